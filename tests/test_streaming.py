"""Streaming jobs resume from their checkpoint and tolerate replayed batches."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_root, duck_rows, spark_rows
from tablescope.operators import quality
from tablescope.plans import streams
from tablescope.streaming import changelog, derived, jobs


def split_halves(spark, folder, table):
    df = spark.read.parquet(f"{folder}/{table}.parquet")
    marked = df.withColumn("_half", F.xxhash64(*df.columns) % 2 == 0)
    return marked.where("_half").drop("_half"), marked.where("not _half").drop("_half")


@pytest.mark.parametrize(
    "table, build, batch",
    [
        ("patient_info", jobs.patient_state, lambda df: quality.current_state(df, with_versions=False)),
        ("patient_info", jobs.province_daily_counts, None),
        ("weather", jobs.daily_mean_temp, None),
        ("book_lines", jobs.word_counts, None),
        ("weather", jobs.station_day_readings, quality.distinct_readings),
    ],
    ids=["patient_state", "province_daily_counts", "daily_mean_temp", "word_counts", "station_day_readings"],
)
def test_stream_resumes_and_replays_without_double_counting(spark, scratch, table, build, batch):
    folder = str(data_root() / "odd")
    first, second = split_halves(spark, folder, table)
    landing, out, cp = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/cp"
    keys = jobs.KEYS[build.__name__]

    def expected(df):
        return spark_rows(batch(df) if batch else build(df))

    first.write.parquet(landing)
    got = jobs.run(spark, build(jobs.source(spark, landing)), keys, out, cp)
    assert_same_rows(spark_rows(got), expected(first))

    second.write.mode("append").parquet(landing)
    got = jobs.run(spark, build(jobs.source(spark, landing)), keys, out, cp)
    full = first.unionByName(second)
    assert_same_rows(spark_rows(got), expected(full))

    # Forget that the last batch was committed: Spark runs it again with the
    # same batch id, and the sink receives the same rows a second time.
    commits = sorted(int(n) for n in os.listdir(f"{cp}/commits") if n.isdigit())
    os.remove(f"{cp}/commits/{commits[-1]}")
    os.remove(f"{cp}/commits/.{commits[-1]}.crc")
    before = spark.read.parquet(out).count()
    got = jobs.run(spark, build(jobs.source(spark, landing)), keys, out, cp)
    assert spark.read.parquet(out).count() > before
    assert_same_rows(spark_rows(got), expected(full))


def test_replayed_batch_changes_nothing(spark, scratch):
    out = f"{scratch}/log"
    write = changelog.append_batch(out)
    b0 = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n long")
    b1 = spark.createDataFrame([("a", 5), (None, 7)], "k string, n long")
    write(b0, 0)
    write(b1, 1)
    first = sorted(map(tuple, changelog.current(spark, out, ["k"]).collect()), key=repr)
    write(b1, 1)
    again = sorted(map(tuple, changelog.current(spark, out, ["k"]).collect()), key=repr)
    assert first == again == sorted([("a", 5), ("b", 2), (None, 7)], key=repr)
    snap = changelog.compact(spark, out, ["k"], f"{scratch}/snapshot")
    assert sorted(map(tuple, changelog.current(spark, out, ["k"], snapshot=snap).collect()), key=repr) == first
    # A batch after the snapshot, and a replay of one it already covers.
    write(spark.createDataFrame([("b", 9)], "k string, n long"), 2)
    write(b0, 0)
    after = sorted(map(tuple, changelog.current(spark, out, ["k"], snapshot=snap).collect()), key=repr)
    assert after == sorted([("a", 5), ("b", 9), (None, 7)], key=repr)
    assert after == sorted(map(tuple, changelog.current(spark, out, ["k"]).collect()), key=repr)
    snap2 = changelog.compact(spark, out, ["k"], f"{scratch}/snapshot2", snapshot=snap)
    assert sorted(map(tuple, changelog.current(spark, out, ["k"], snapshot=snap2).collect()), key=repr) == after


def test_stream_reads_a_table_stored_as_a_folder(spark, scratch):
    from tablescope.plans import streams

    folder = f"{scratch}/tables"
    lines = spark.read.parquet(str(data_root() / "odd" / "book_lines.parquet"))
    lines.repartition(3).write.parquet(f"{folder}/book_lines.parquet")
    assert streams.landing(spark, folder, "book_lines") == (f"{folder}/book_lines.parquet", "*.parquet")
    got = streams.stream_book_word_counts(spark, folder, output=f"{scratch}/out", checkpoint=f"{scratch}/cp")
    want = jobs.word_counts(lines)
    assert_same_rows(spark_rows(got), spark_rows(want))
    odd = str(data_root() / "odd")
    assert streams.landing(spark, odd, "book_lines") == (odd, "book_lines.parquet")


@pytest.mark.parametrize("name", ["outbreak_alarm", "case_weather"])
def test_derived_results_resume_replay_and_change(spark, scratch, name):
    """Rows arrive in two waves; the first wave's results are replaced where the second changes them."""
    folder = str(data_root() / ("sf0.001" if name == "outbreak_alarm" else "odd"))
    landing, out, cp = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/cp"
    tables = ("patient_info",) if name == "outbreak_alarm" else ("patient_info", "weather")
    halves = {table: split_halves(spark, folder, table) for table in tables}

    def run():
        return spark_rows(getattr(streams, f"stream_{name}")(spark, landing, output=out, checkpoint=cp))

    def expected():
        return duck_rows(duck_folders(landing, tables), getattr(streams, f"STREAM_{name}_SQL".upper()))

    for wave in (0, 1):
        for table in tables:
            halves[table][wave].write.mode("append").parquet(f"{landing}/{table}.parquet")
        found = run()
        assert found
        assert_same_rows(found, expected())
    commits = sorted(int(n) for n in os.listdir(f"{cp}/commits") if n.isdigit())
    os.remove(f"{cp}/commits/{commits[-1]}")
    os.remove(f"{cp}/commits/.{commits[-1]}.crc")
    assert_same_rows(run(), expected())


def test_known_facts_are_shuffled_before_they_are_made_distinct(spark, scratch):
    """Hardly any fact repeats, so grouping them where they are read would hold nearly all of a task in memory."""
    plans = []

    def derive(facts):
        plans.append(facts._jdf.queryExecution().executedPlan().toString())
        return jobs.outbreak_alarms(facts)

    rows = jobs.source(spark, *streams.landing(spark, str(data_root() / "sf0.001"), "patient_info"))
    derived.maintain(jobs.dated_cases(rows), derive, f"{scratch}/out", f"{scratch}/checkpoint", reach=1)
    lines = plans[-1].splitlines()
    shuffle = max(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
    assert "FileScan parquet" in "".join(lines[shuffle:])
    assert not any("Aggregate" in line for line in lines[shuffle:])


def duck_folders(landing, tables):
    con = duckdb.connect()
    for table in tables:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{landing}/{table}.parquet/*.parquet')")
    return con
