"""Casts and lenient math on a small people-like table: names, ids and ratings.

Customers stand in for a table of people with a name, an integer id and a
decimal rating (the account balance). These jobs show how values behave
when retyped: a square root of a negative rating is NaN, math on a name is
NULL instead of an error, integer casts truncate toward zero, and a rating
cast to text still averages to the same mean once parsed back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import to_int
from ..functions.parse import parse_number
from ..functions.sql import mean_sql, number_sql
from ..operators.stats import mean
from ..sources.tables import read_table


def _people(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer").select(
        F.col("c_custkey").alias("id"), F.col("c_name").alias("name"), F.col("c_acctbal").alias("rating")
    )


def customer_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: ``(id, name, rating, sqrt_rating, sqrt_name, id_as_double, rating_as_int)``.

    ``sqrt_rating`` is NaN for a negative rating; ``sqrt_name`` is NULL because
    a name is not a number; ``rating_as_int`` drops the fraction toward zero.
    """
    return _people(spark, data_dir).select(
        "id",
        "name",
        "rating",
        F.sqrt("rating").alias("sqrt_rating"),
        F.sqrt(parse_number("name")).alias("sqrt_name"),
        F.col("id").cast("double").alias("id_as_double"),
        to_int("rating").alias("rating_as_int"),
    )


def customer_rating_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(n_ratings, mean_rating, mean_rating_as_text)``: the mean, before and after a cast to text."""
    people = _people(spark, data_dir).select("rating", F.col("rating").cast("string").alias("rating_text"))
    return people.agg(
        F.count("rating").alias("n_ratings"),
        mean("rating").alias("mean_rating"),
        mean(parse_number("rating_text")).alias("mean_rating_as_text"),
    )


# Reference SQL over tables registered under their names.

CUSTOMER_CASTS_SQL = f"""
SELECT c_custkey AS id, c_name AS name, c_acctbal AS rating, sqrt(c_acctbal) AS sqrt_rating,
       sqrt({number_sql('c_name')}) AS sqrt_name, CAST(c_custkey AS DOUBLE) AS id_as_double,
       CAST(trunc(c_acctbal) AS INTEGER) AS rating_as_int
FROM customer
"""

CUSTOMER_RATING_MEAN_SQL = f"""
SELECT count(c_acctbal) AS n_ratings, {mean_sql('c_acctbal')} AS mean_rating,
       {mean_sql('c_acctbal')} AS mean_rating_as_text
FROM customer
"""
