"""Results that follow from all facts seen so far, kept up to date as rows arrive.

Some results need more than a running sum: a mean of distinct values that may
still be corrected, or a comparison with the days before. ``maintain`` keeps the
facts of a stream in a table partitioned by month. For every batch it adds the new
facts, derives the results of the months that they can change anew, and appends
these to a results table. ``current`` reads each month as last derived, so a
result that no longer holds is gone.

The checkpoint remembers which rows were read. A batch repeated after a failure
adds facts that are there already, which are read distinct, and results of its own,
of which one attempt is read. So it changes nothing. Months are few, so their list may pass through the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.align import dealt

Derive = Callable[[DataFrame], DataFrame]
# Most files of a month that one batch adds.
FILES_A_MONTH = 16


def _later(month: str, by: int) -> str:
    year, number = divmod(12 * int(month[:4]) + int(month[5:]) - 1 + by, 12)
    return f"{year:04}-{number + 1:02}"


def maintain(facts: DataFrame, derive: Derive, output: str, checkpoint: str, reach: int = 0) -> None:
    """Process all facts available now and stop.

    The streaming ``facts`` and the results of ``derive`` have a column ``month`` (yyyy-MM). ``derive`` gets distinct
    facts. With ``reach``, facts also count for the results of so many months after theirs.
    """
    schema, spark = facts.schema, facts.sparkSession
    # Without any rows yet, the tables exist all the same.
    none = derive(spark.createDataFrame([], schema)).withColumn("version", F.lit("")).limit(0)
    none.write.mode("append").parquet(f"{output}/results")
    none.select("month", "version").write.mode("append").parquet(f"{output}/months")

    def update(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        new_facts = dealt(batch, *batch.columns).distinct()
        # Dealt again by month, so that a month gets few files.
        spread = F.pmod(F.xxhash64(*batch.columns), F.lit(FILES_A_MONTH))
        new_facts.repartition("month", spread).write.mode("append").partitionBy("month").parquet(f"{output}/facts")
        new = {row.month for row in batch.select("month").distinct().collect()}
        batch.unpersist()
        changed = sorted({_later(month, by) for month in new for by in range(reach + 1)})
        if not changed:
            return
        needed = sorted({_later(month, -by) for month in changed for by in range(reach + 1)})
        version = F.lit(f"{batch_id:012}-{uuid.uuid4().hex}")
        known = spark.read.schema(schema).parquet(f"{output}/facts").where(F.col("month").isin(needed))
        results = derive(dealt(known, *known.columns).distinct()).where(F.col("month").isin(changed)).withColumn("version", version)
        results.write.mode("append").parquet(f"{output}/results")
        months = spark.range(1).select(F.explode(F.array(*map(F.lit, changed))).alias("month"))
        months.withColumn("version", version).write.mode("append").parquet(f"{output}/months")

    query = facts.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query.start().awaitTermination()


def current(spark: SparkSession, output: str) -> DataFrame:
    """The results that hold now."""
    last = spark.read.parquet(f"{output}/months").groupBy("month").agg(F.max("version").alias("version"))
    return spark.read.parquet(f"{output}/results").join(last, ["month", "version"]).drop("month", "version")
