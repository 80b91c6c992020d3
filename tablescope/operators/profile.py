"""Profile tables: row counts, type audits, missing dates, coverage and summaries.

Each profile is one aggregate over the table with every column's statistics
side by side, turned into one row per column afterwards, so a table is
scanned once however many columns it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions.parse import is_number_text, parse_date, parse_number
from .stats import exact_quantiles, mean, unpivot_values


def union_all(frames):
    """Union of frames with the same columns, matched by name."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(label, n_rows)`` for each labelled table; an empty table gives 0."""
    return union_all(
        [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(label).alias("label"), "n_rows")
         for label, df in tables.items()]
    )


def type_audit(df: DataFrame, table_name: str) -> DataFrame:
    """Per column, values present and values that would parse as a number or a date.

    ``(table_name, column_name, dtype, n_non_null, n_numeric, n_date)``.
    """
    aggs, rows = [], []
    for i, field in enumerate(df.schema.fields):
        text = F.col(field.name).cast("string")
        aggs += [
            F.count(text).alias(f"nn_{i}"),
            F.count_if(is_number_text(text)).alias(f"num_{i}"),
            F.count_if(parse_date(text).isNotNull()).alias(f"date_{i}"),
        ]
        rows.append(
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(field.name).alias("column_name"),
                F.lit(field.dataType.simpleString()).alias("dtype"),
                F.col(f"nn_{i}").alias("n_non_null"),
                F.col(f"num_{i}").alias("n_numeric"),
                F.col(f"date_{i}").alias("n_date"),
            )
        )
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def null_audit(df: DataFrame, date_col: str, label: str) -> tuple[DataFrame, DataFrame]:
    """Rows before and after dropping unparseable dates, and the cleaned date column.

    Returns ``(audit, cleaned)``: ``audit`` is one row ``(label, n_before,
    n_after, n_dropped)``; ``cleaned`` is the parsed date column with NULLs
    removed, ready for further use.
    """
    parsed = parse_date(date_col)
    audit = df.agg(F.count(F.lit(1)).alias("n_before"), F.count(parsed).alias("n_after")).select(
        F.lit(label).alias("label"),
        "n_before",
        "n_after",
        (F.col("n_before") - F.col("n_after")).alias("n_dropped"),
    )
    cleaned = df.select(parsed.alias(date_col)).where(F.col(date_col).isNotNull())
    return audit, cleaned


def date_coverage(df: DataFrame, date_col: Column, label: str) -> DataFrame:
    """First and last date, NULLs skipped: ``(label, min_date, max_date)``."""
    return df.agg(F.min(date_col).alias("min_date"), F.max(date_col).alias("max_date")).select(
        F.lit(label).alias("label"), "min_date", "max_date"
    )


def extremes(df: DataFrame, measures, value=parse_number) -> DataFrame:
    """Smallest and largest parsed value per column: ``(measure, min_value, max_value)``.

    Each column is parsed once in a projection; both aggregates read the result.
    """
    parsed = df.select(*[value(m).alias(f"x_{i}") for i, m in enumerate(measures)])
    aggs, rows = [], []
    for i, m in enumerate(measures):
        aggs += [F.min(f"x_{i}").alias(f"lo_{i}"), F.max(f"x_{i}").alias(f"hi_{i}")]
        rows.append(
            F.struct(F.lit(m).alias("measure"), F.col(f"lo_{i}").alias("min_value"), F.col(f"hi_{i}").alias("max_value"))
        )
    return parsed.agg(*aggs).select(F.inline(F.array(*rows)))


QUARTILES = (0.25, 0.5, 0.75)


def summarize(df: DataFrame, exact: bool = True, accuracy: int = 1000) -> DataFrame:
    """Per-column summary of a raw table.

    ``(column_name, n, mean, stddev, min, q25, q50, q75, max, min_text, max_text)``.
    ``n`` counts non-NULL values; the numeric statistics use the values that
    parse as numbers; ``min_text``/``max_text`` compare text in code point
    order. Quartiles are exact observed values, or with ``exact=False`` come
    from a mergeable sketch with rank error at most ``1/accuracy`` of the values.
    """
    columns = df.columns
    numeric = {
        f.name: (parse_number(f.name) if isinstance(f.dataType, StringType) else F.col(f.name).cast("double"))
        for f in df.schema.fields
    }
    # Parse every column once; all statistics of a column read the parsed value.
    parsed = df.select(
        *[F.col(c).cast("string").alias(f"t_{i}") for i, c in enumerate(columns)],
        *[numeric[c].alias(f"x_{i}") for i, c in enumerate(columns)],
    )
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(f"x_{i}")
        text = F.col(f"t_{i}")
        aggs += [
            F.count(text).alias(f"n_{i}"),
            mean(x).alias(f"mean_{i}"),
            F.stddev_samp(x).alias(f"sd_{i}"),
            F.min(x).alias(f"min_{i}"),
            F.max(x).alias(f"max_{i}"),
            F.min(text).alias(f"mint_{i}"),
            F.max(text).alias(f"maxt_{i}"),
        ]
        if not exact:
            probs = F.array(*[F.lit(p) for p in QUARTILES])
            aggs.append(F.percentile_approx(x, probs, accuracy).alias(f"q_{i}"))

    def quartile(i, k):
        return F.col(f"q_{i}")[k] if not exact else F.lit(None).cast("double")

    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n_{i}").alias("n"),
            F.col(f"mean_{i}").alias("mean"),
            F.col(f"sd_{i}").alias("stddev"),
            F.col(f"min_{i}").alias("min"),
            quartile(i, 0).alias("q25"),
            quartile(i, 1).alias("q50"),
            quartile(i, 2).alias("q75"),
            F.col(f"max_{i}").alias("max"),
            F.col(f"mint_{i}").alias("min_text"),
            F.col(f"maxt_{i}").alias("max_text"),
        )
        for i, c in enumerate(columns)
    ]
    summary = parsed.agg(*aggs).select(F.inline(F.array(*rows)))
    if not exact:
        return summary

    values = parsed.select(*[F.col(f"x_{i}").alias(c) for i, c in enumerate(columns)])
    long = unpivot_values(values, columns).withColumnRenamed("measure", "column_name")
    quantiles = exact_quantiles(long, ["column_name"], QUARTILES)
    wide = quantiles.groupBy("column_name").agg(
        *[F.max(F.when(F.col("prob") == F.lit(p), F.col("value"))).alias(name)
          for p, name in zip(QUARTILES, ("q25", "q50", "q75"))]
    )
    return (
        summary.drop("q25", "q50", "q75")
        .join(wide, "column_name", "left")
        .select("column_name", "n", "mean", "stddev", "min", "q25", "q50", "q75", "max", "min_text", "max_text")
    )


def preview(df: DataFrame, label: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows of a table as JSON text: ``(table_name, row)``; no defined order.

    Only as many scan tasks run as it takes to find ``n`` rows; NULL columns are shown.
    """
    text = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
    rows = [(label, row[0]) for row in df.select(text).take(n)]
    return df.sparkSession.createDataFrame(rows, "table_name string, row string")

