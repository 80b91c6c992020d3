"""The command-line entry point runs a named analysis and writes its result."""

from __future__ import annotations

from conftest import assert_same_rows, data_root, spark_rows
from tablescope.__main__ import analyses, main
from tablescope.plans import books, panels


def test_every_analysis_is_runnable_by_name():
    names = analyses()
    assert {"monthly_province_corr", "book_word_frequency", "stream_book_word_counts", "infection_chain_depth"} <= set(names)
    assert all(not name.startswith("_") for name in names)


def test_cli_writes_the_result(spark, scratch):
    folder = str(data_root() / "sf0.001")
    assert main(["monthly_province_corr", folder, "--output", f"{scratch}/corr"]) == 0
    got = spark_rows(spark.read.parquet(f"{scratch}/corr"))
    assert_same_rows(got, spark_rows(panels.monthly_province_corr(spark, folder)))
    assert main(["book_word_frequency", folder, "--param", "k=3", "--output", f"{scratch}/top"]) == 0
    got = spark_rows(spark.read.parquet(f"{scratch}/top"))
    assert_same_rows(got, spark_rows(books.book_word_frequency(spark, folder, k=3)))
