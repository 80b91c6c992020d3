"""Streaming versions of the daily counts, word counts, mean temperatures and patient state.

Each job reads arriving Parquet files from a landing folder, keeps its
running aggregate in Spark's state store (restored from the checkpoint after
a stop or a lost executor) and writes every micro-batch's changed rows to a
changelog table (see ``changelog``). No watermark is set: rows count however
late they arrive, so state holds one entry per key; for very many keys use the
RocksDB state store provider.

``start`` returns the running ``StreamingQuery``; ``run`` processes
everything available now, stops, and returns the current result table.
Running again with the same checkpoint resumes where the previous run
stopped, with no row lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.columns import year_month
from ..functions.parse import parse_date, parse_number
from ..functions.text import fold, split_words
from ..operators.quality import distinct_readings, furthest_state
from ..operators.stats import mean
from ..operators.temperature import province_days, typed_readings
from . import changelog


def source(
    spark: SparkSession,
    folder: str,
    pattern: str = "*.parquet",
    files_per_batch: int | None = None,
    schema=None,
) -> DataFrame:
    """Stream of rows from the Parquet files in ``folder`` matching ``pattern``, as they land.

    Without ``schema`` it is taken from the files already present, which
    lists the folder once; pass it for a large landing folder.
    """
    if schema is None:
        schema = spark.read.option("pathGlobFilter", pattern).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def province_daily_counts(rows: DataFrame) -> DataFrame:
    """Running ``(province, date, num_patients)`` over patient rows with a parsed confirmation day."""
    dated = rows.select("province", parse_date("confirmed_date").alias("date")).where(F.col("date").isNotNull())
    return dated.groupBy("province", "date").agg(F.count(F.lit(1)).alias("num_patients"))


def word_counts(rows: DataFrame) -> DataFrame:
    """Running ``(word, n)`` over arriving lines."""
    return rows.select(F.explode(split_words("value")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")
    )


def daily_mean_temp(rows: DataFrame) -> DataFrame:
    """Running ``(date, avg_temp, n_values)`` over readings with a parsed day and temperature."""
    typed = rows.select(parse_date("date").alias("date"), parse_number("avg_temp").alias("t")).where(
        F.col("date").isNotNull() & F.col("t").isNotNull()
    )
    return typed.groupBy("date").agg(mean("t").alias("avg_temp"), F.count("t").alias("n_values"))


def station_day_readings(rows: DataFrame) -> DataFrame:
    """Running ``(code, date, t, k, province)``: the distinct readings of each station-day.

    State holds one entry per station, day and distinct parsed reading, with
    its row count; ``quality.fold_readings`` turns the current table into one
    row per station-day, so a re-sent or repeated reading never counts twice.
    """
    return distinct_readings(rows)


def patient_state(rows: DataFrame) -> DataFrame:
    """Running ``(patient_id, state, released_date, n_rows)``: furthest state per patient."""
    folded = rows.groupBy("patient_id").agg(
        furthest_state("state", parse_date("released_date")).alias("best"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return folded.select(
        "patient_id",
        F.col("best.rank.state").alias("state"),
        F.col("best.released_date").alias("released_date"),
        "n_rows",
    )


def dated_cases(rows: DataFrame) -> DataFrame:
    """``(month, province, date, patient_id)`` of rows with a confirmation day; provinces are folded."""
    cases = rows.select(fold("province").alias("province"), parse_date("confirmed_date").alias("date"), "patient_id")
    return cases.where("date IS NOT NULL").select(year_month("date").alias("month"), "*")


def outbreak_alarms(cases: DataFrame) -> DataFrame:
    """``(month, province, date, cases, expected, score)``: days with far more cases than three to nine days before.

    ``cases`` are distinct ``dated_cases``. ``score`` is the surplus in standard deviations of those seven days, of at
    least one case.
    """
    daily = cases.groupBy("month", "province", "date").agg(F.count(F.lit(1)).alias("cases"))
    before = Window.partitionBy("province").orderBy(F.unix_date("date")).rangeBetween(-9, -3)
    total, square = (F.coalesce(F.sum(x).over(before), F.lit(0)) for x in (F.col("cases"), F.col("cases") * F.col("cases")))
    expected = total / 7
    deviation = F.sqrt((square - total * total / 7) / 6)
    scored = daily.select("*", expected.alias("expected"), ((F.col("cases") - expected) / F.greatest(deviation, F.lit(1.0))).alias("score"))
    return scored.where(F.round("score", 9) > 3)


def cases_and_readings(patients: DataFrame, weather: DataFrame) -> DataFrame:
    """Arriving cases and temperatures in one stream of facts: ``patient_id`` is NULL for a reading, ``t`` for a case."""
    readings = typed_readings(weather).select(year_month("date").alias("month"), "*")
    return dated_cases(patients).unionByName(readings, allowMissingColumns=True).where("province IS NOT NULL")


def cases_with_weather(facts: DataFrame) -> DataFrame:
    """``(month, patient_id, province, confirmed_date, avg_temp)`` of the cases whose province has a temperature that day."""
    temps = province_days(facts.where("t IS NOT NULL").select("code", "province", "date", "t"))
    return facts.where("t IS NULL").join(temps, ["province", "date"]).select(
        "month", "patient_id", "province", F.col("date").alias("confirmed_date"), "avg_temp"
    )


# Key columns of each running aggregate, by builder name.
KEYS = {
    "province_daily_counts": ("province", "date"),
    "word_counts": ("word",),
    "daily_mean_temp": ("date",),
    "patient_state": ("patient_id",),
    "station_day_readings": ("code", "date", "t"),
}


def start(aggregate: DataFrame, output: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Start writing the changed rows of a streaming aggregate to the changelog at ``output``."""
    writer = (
        aggregate.writeStream.outputMode("update")
        .foreachBatch(changelog.append_batch(output))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run(spark: SparkSession, aggregate: DataFrame, keys, output: str, checkpoint: str) -> DataFrame:
    """Process all rows available now, stop, and return the current result table."""
    query = start(aggregate, output, checkpoint, available_now=True)
    query.awaitTermination()
    return changelog.current(spark, output, keys)
