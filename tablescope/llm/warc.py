"""Publishing web pages as WARC archives that can be read record by record.

Spark's text writer produces an archive as one gzip stream over the whole file:
small, but a reader must inflate everything before the record it wants. The
normaliser inflates each such stream once, rewrites every record as a gzip member
of its own into a new archive, and keeps an index of archive, offset and length
beside them. Standard readers open the new archives, and with the index a single
record is read alone. Streams are read and written in pieces, so a task holds one
record at a time, however large its archive.

Pages with equal payloads of ``least_revisit`` bytes or more are stored once:
the largest ``page_id`` is the response, the others revisit it. NULL HTML counts
as an empty payload, and a NULL ``page_id`` is written as an empty number.
Repeated rows of the responding page are all responses.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.scratch import new_folder
from .tables import read_corpus

LINE = "\r\n"
CHUNK = 1 << 20
SPAN = 8 << 20  # bytes of archives that a task reads back
INDEX = "archive string, offset bigint, length bigint, record_id string"
RECORDS = "page_id bigint, record_type string, refers_to bigint, payload_digest string, payload_bytes bigint, payload binary"


def page_records(pages: DataFrame, least_revisit: int = 1000) -> DataFrame:
    """One WARC record per page, as text in column ``record``."""
    html = F.coalesce("html", F.lit(""))
    digests = pages.select("page_id", F.sha1(html).alias("digest"), F.octet_length(html).alias("size"))
    shared = digests.filter(F.col("size") >= least_revisit).groupBy("digest", "size")
    responses = shared.agg(F.max("page_id").alias("response_id"))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("digest"), F.octet_length(html).alias("size"))
    rows = rows.join(responses, ["digest", "size"], "left")
    revisits = F.coalesce(~F.col("page_id").eqNullSafe(F.col("response_id")) & F.col("response_id").isNotNull(), F.lit(False))

    def page_uri(column: str):
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))

    http = F.concat_ws(
        LINE, F.lit("HTTP/1.1 200 OK"), F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), "size"), F.lit(LINE),
    )
    block = F.when(revisits, http).otherwise(F.concat(http, "html"))
    header = F.concat_ws(
        LINE,
        F.lit("WARC/1.0"),
        F.concat(F.lit("WARC-Type: "), F.when(revisits, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), page_uri("page_id")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"\s", "%20")),
        F.date_format(F.current_timestamp(), "'WARC-Date: 'yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(revisits, F.lit("WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        F.when(revisits, F.concat(F.lit("WARC-Refers-To: "), page_uri("response_id"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
        F.lit(LINE),
    )
    return rows.select(F.concat(header, block).alias("record"))


def write_archives(records: DataFrame, folder: str) -> None:
    """One archive per task, each a single gzip stream; a record ends with two line breaks."""
    records.write.option("lineSep", LINE * 2).option("compression", "gzip").text(folder)


def inflated(stream: BinaryIO) -> Iterator[bytes]:
    """Pieces of a gzip file's content, whether it has one member or many."""
    data = stream.read(CHUNK)
    while data:
        unzip = zlib.decompressobj(31)
        while not unzip.eof:
            piece = unzip.decompress(data, CHUNK)
            if not data and not piece and not unzip.eof:
                raise EOFError("the gzip stream ends inside a member")
            yield piece
            data = unzip.unused_data if unzip.eof else unzip.unconsumed_tail or stream.read(CHUNK)
        data = data or stream.read(CHUNK)


def split_records(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """The records of an inflated archive, as their declared lengths divide it."""
    held, need = bytearray(), 0
    for chunk in chunks:
        held += chunk
        while len(held) >= need:
            head = held.find(b"\r\n\r\n")
            if head < 0:
                need = len(held) + 1
                break
            length = re.search(rb"(?i)\r\nContent-Length: *(\d+)", held[: head + 2])
            need = head + 4 + int(length[1]) + 4
            if len(held) < need:
                break
            yield bytes(held[:need])
            del held[:need]
            need = 1
    if held:
        raise EOFError("the archive ends inside a record")


def located(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a file that Spark names; tasks write and read parts of it there."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def normalise(spark: SparkSession, streams: str, folder: str) -> DataFrame:
    """Rewrite the archives in ``streams`` into ``folder``, one gzip member per record, and list the members.

    Every attempt at an archive writes a file with a name of its own. The rows
    name the archives that count; a lost attempt may leave an unfinished file, which no row names.
    Write the rows to a table before using them: computing them again writes the archives again.
    """
    target, path = located(folder)
    target.create_dir(path)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for stream in batch.column("path").to_pylist():
                name = f"{stream.rpartition('/')[2].partition('.')[0]}-{uuid.uuid4().hex[:8]}.warc.gz"
                source, source_path = located(stream)
                target, path = located(f"{folder}/{name}")
                offset, ids, offsets, lengths = 0, [], [], []
                with source.open_input_stream(source_path, compression=None) as old, target.open_output_stream(path, compression=None) as new:
                    for record in split_records(inflated(old)):
                        member = gzip.compress(record, 6, mtime=0)
                        new.write(member)
                        ids.append(re.search(rb"(?i)\r\nWARC-Record-ID: *(\S+)", record)[1].decode())
                        offsets.append(offset)
                        lengths.append(len(member))
                        offset += len(member)
                columns = zip(([name] * len(ids), offsets, lengths, ids), (pa.string(), pa.int64(), pa.int64(), pa.string()))
                yield pa.RecordBatch.from_arrays([pa.array(*c) for c in columns], [c.split()[0] for c in INDEX.split(", ")])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(streams)
    return files.select("path").mapInArrow(rewrite, INDEX)


def parse_record(record: bytes) -> tuple:
    """Page, type, referred page, payload digest and size, and payload of one record; a revisit has no payload."""
    header, _, block = record[:-4].partition(b"\r\n\r\n")
    fields = dict(re.findall(r"\r\n([^:\r\n]+): *([^\r\n]*)", header.decode()))
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(re.search(rb"(?i)\r\nContent-Length: *(\d+)", http)[1])

    def page(name: str) -> int | None:
        number = fields.get(name, "")[10:-1]
        return int(number) if number else None

    if fields["WARC-Type"] == "revisit":
        return page("WARC-Record-ID"), "revisit", page("WARC-Refers-To"), fields["WARC-Payload-Digest"][5:], size, None
    return page("WARC-Record-ID"), "response", None, hashlib.sha1(payload).hexdigest(), len(payload), payload


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` lists, each read from its archive in ``folder`` by offset and length alone.

    Digests of responses are taken anew. Neighbouring records are read by one task.
    """
    types = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary())
    names = [column.split()[0] for column in RECORDS.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, archive, found, held = None, None, [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if row["archive"] != name:
                    if archive:
                        archive.close()
                    name = row["archive"]
                    files, path = located(f"{folder}/{name}")
                    archive = files.open_input_file(path)
                record = gzip.decompress(archive.read_at(row["length"], row["offset"]))
                found.append(parse_record(record))
                held += len(record)
                if held > CHUNK:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)
                    found, held = [], 0
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)
        if archive:
            archive.close()

    tasks = 1 + (index.agg(F.sum("length")).first()[0] or 0) // SPAN
    placed = index.repartitionByRange(tasks, "archive", "offset").sortWithinPartitions("archive", "offset")
    return placed.select("archive", "offset", "length").mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Archive every page, normalise the archives, and list the records read back.

    ``folder`` must not exist; it gets ``streams`` (archives as first written),
    ``archives`` (normalised) and ``index`` (archive, offset, length and record).
    """
    folder = folder or new_folder(spark, "warc")
    write_archives(page_records(read_corpus(spark, data_dir, "pages")), f"{folder}/streams")
    normalise(spark, f"{folder}/streams", f"{folder}/archives").write.parquet(f"{folder}/index")
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    return read_records(index, f"{folder}/archives").drop("payload")
