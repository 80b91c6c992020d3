"""File readers and writers: headered CSV, plain text lines and Parquet.

Writers never overwrite: the default save mode fails when the target folder
exists. Every output is a folder of part files written in parallel, one per
partition. ``single_file=True`` leaves one part file. For CSV on mounted storage
it is joined from parts by many tasks; elsewhere, and for Parquet, one task
writes it from all rows, which is meant only for small exports.

CSV comes in two flavours:

* the default options, as most tools export CSV: a round trip trims padding,
  turns ``''`` into NULL and splits rows at embedded line breaks;
* ``lossless=True``: every value survives, NULL stays distinct from the empty
  string, padding, commas, quotes, backslashes and line breaks are kept. The
  reader then needs ``multiLine``, so each CSV file is read by one task; write
  many part files to keep the read parallel.
"""

from __future__ import annotations

import math
import os
import shutil
from collections import defaultdict
from glob import escape, glob

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Marker written for NULL in the lossless preset, so that it differs from the empty string.
NULL_MARKER = "\\N"

_LOSSLESS_WRITE = {
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "nullValue": NULL_MARKER,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_LOSSLESS_READ = {
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARKER,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}


# Bytes of a joined file that one task writes.
BLOCK = 1 << 25

# Texts that could be read back as the marker: they get one more backslash on the way out.
_MARKER_LIKE = r"^\\+N\z"


def _texts(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def _escape_markers(df: DataFrame) -> DataFrame:
    def escaped(c):
        return F.when(c.rlike(_MARKER_LIKE), F.concat(F.lit("\\"), c)).otherwise(c)

    return df.select(*(escaped(df[c]).alias(c) if c in _texts(df) else df[c] for c in df.columns))


def _unescape_markers(df: DataFrame) -> DataFrame:
    def plain(c):
        return F.when(c.rlike(_MARKER_LIKE), F.substring(c, F.lit(2), F.length(c))).otherwise(c)

    return df.select(*(plain(df[c]).alias(c) if c in _texts(df) else df[c] for c in df.columns))


def text_schema(columns) -> StructType:
    """All-string schema for the given column names."""
    return StructType([StructField(c, StringType(), True) for c in columns])


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    lossless: bool = False,
) -> DataFrame:
    """Read headered CSV. Without a schema every column is a string (no inference pass)."""
    reader = spark.read.option("header", "true")
    if lossless:
        reader = reader.options(**_LOSSLESS_READ)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    return _unescape_markers(df) if lossless else df


def write_csv(
    df: DataFrame,
    path: str,
    single_file: bool = False,
    lossless: bool = False,
    partitions: int | None = None,
) -> None:
    """Write headered CSV into a new folder; fails if the folder exists."""
    out = _escape_markers(df) if lossless else df
    options = {"header": "true", **(_LOSSLESS_WRITE if lossless else {})}
    folder = _mounted(df.sparkSession, path) if single_file else None
    if folder:
        _write_joined_csv(out, path, folder, options)
    else:
        _shape(out, single_file, partitions).write.mode("errorifexists").options(**options).csv(path)


def _mounted(spark: SparkSession, path: str) -> str | None:
    """``path`` as plain file functions take it, or None if it is not on mounted storage."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    uri = files.makeQualified(folder).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def _write_joined_csv(df: DataFrame, path: str, folder: str, options: dict[str, str]) -> None:
    """Write one headered CSV file without bringing all rows to one task.

    Spark writes the header line to the new folder and the rows, in parallel,
    to part files in a sub-folder that readers skip. The joined file then takes
    the place of the header's, and the folder is marked as complete.
    """
    unmarked = {**options, "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    df.limit(0).write.mode("errorifexists").options(**unmarked).csv(path)
    df.write.mode("errorifexists").options(**{**options, "header": "false"}).csv(f"{path}/_rows")
    rows = f"{folder}/_rows"
    (header,) = glob(f"{escape(folder)}/part-*")
    _join_files(df.sparkSession, [header, *sorted(glob(f"{escape(rows)}/part-*"))], f"{rows}/joined")
    for checksum in glob(f"{escape(folder)}/.part-*.crc"):
        os.remove(checksum)
    os.replace(f"{rows}/joined", header)
    shutil.rmtree(rows)
    open(f"{folder}/_SUCCESS", "x").close()


def _join_files(spark: SparkSession, files: list[str], target: str) -> None:
    """Move the contents of ``files``, one after another, into the new file ``target``, each task one block of it.

    Blocks do not overlap, and a repeated task writes the same bytes to the
    same place. An eighth of a large file is joined at a time and its parts are
    then removed, so that the disk does not hold all rows twice.
    """
    blocks, end = defaultdict(list), 0
    for file in files:
        start, size = 0, os.path.getsize(file)
        while start < size:
            length = min(size - start, BLOCK - end % BLOCK)
            blocks[end // BLOCK * BLOCK].append((file, start, length))
            start, end = start + length, end + length

    def fill(block: tuple[int, list[tuple[str, int, int]]]) -> None:
        offset, slices = block
        with open(target, "r+b") as joined:
            joined.seek(offset)
            for file, start, length in slices:
                with open(file, "rb") as part:
                    part.seek(start)
                    if joined.write(part.read(length)) < length:
                        raise EOFError(f"{file} is shorter than it was")

    with open(target, "xb") as joined:
        joined.truncate(end)
    todo, kept = list(blocks.items()), list(files)
    step = max(64, math.ceil(len(todo) / 8))
    for first in range(0, len(todo), step):
        some = todo[first : first + step]
        spark.sparkContext.parallelize(some, len(some)).foreach(fill)
        # The last file read may go on in the next block; those before it are done with.
        done = kept.index(some[-1][1][-1][0])
        for file in kept[:done]:
            os.remove(file)
        kept = kept[done:]


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_parquet(
    df: DataFrame,
    path: str,
    single_file: bool = False,
    partitions: int | None = None,
) -> None:
    """Write Parquet into a new folder, keeping column types; fails if the folder exists."""
    _shape(df, single_file, partitions).write.mode("errorifexists").parquet(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, column ``value``; blank lines are kept as empty strings.

    LF, CR and CRLF all end a line.
    """
    return spark.read.text(path)


def write_lines(df: DataFrame, column: str, path: str) -> None:
    """Write one text line per row of ``column``; fails if the folder exists."""
    df.select(column).write.mode("errorifexists").text(path)


def format_round_trip(spark: SparkSession, df: DataFrame, csv_dir: str, parquet_dir: str) -> DataFrame:
    """Export ``df`` as one headered CSV file and as Parquet, re-read both, report what survives.

    ``(format, column_name, dtype_written, dtype_read, n_non_null)``, one row
    per format and column: CSV read back with a header and no schema gives
    text for every column; Parquet keeps the written types. ``n_non_null``
    counts the written values, taken from the Parquet copy. Both folders must
    not exist.
    """
    write_csv(df, csv_dir, single_file=True)
    write_parquet(df, parquet_dir)
    back = {"csv": read_csv(spark, csv_dir), "parquet": read_parquet(spark, parquet_dir)}
    written = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    counts = back["parquet"].agg(*[F.count(F.col(c)).alias(c) for c in df.columns])
    rows = []
    for fmt, copy in back.items():
        read_types = {f.name: f.dataType.simpleString() for f in copy.schema.fields}
        for c in df.columns:
            rows.append(
                F.struct(
                    F.lit(fmt).alias("format"),
                    F.lit(c).alias("column_name"),
                    F.lit(written[c]).alias("dtype_written"),
                    F.lit(read_types.get(c)).cast("string").alias("dtype_read"),
                    F.col(c).alias("n_non_null"),
                )
            )
    return counts.select(F.inline(F.array(*rows)))


def _shape(df: DataFrame, single_file: bool, partitions: int | None) -> DataFrame:
    # repartition rather than coalesce: upstream work keeps its parallelism and
    # only the final write is narrowed.
    if single_file:
        return df.repartition(1)
    if partitions:
        return df.repartition(partitions)
    return df
