"""Format-preserving pseudonyms for personal data.

E-mail names, card and phone numbers, IP addresses and dates are replaced by
others of the same format. A keyed Feistel network permutes each value within
its format, so equal values stay equal across documents and different ones stay
different, and nobody without the key can invert it. A value is a list of
digits, each with its own radix; rounds alternate between the digits at even
and odd places, adding a keyed hash of the other half.

NULL text stays NULL; texts without personal data are returned unchanged.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_corpus

ROUNDS = 8
EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
DATE = r"(?<![\d-])\d{4}-\d{2}-\d{2}(?![\d-])"
ADDRESS = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)"
PHONE = r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)|(?<!\d)\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?!\d)"
CARD = r"(?<![\d+])\d(?:[ -]?\d){12,18}(?!\d)"
BEFORE_CARDS = "|".join((EMAIL, DATE, ADDRESS))

# The Gregorian calendar repeats after 400 years of 146,097 = 189 * 773 days. Dates stay in their 400 years.
CYCLE_START, CYCLE_DAYS, CYCLE_STEP = "2000-01-01", 146_097, 773
KEY_SETTING = "spark.tablescope.pseudonyms.key"


def permute(values: Column, radices: Column, key: str) -> Column:
    """Feistel permutation of ``values``, each below the radix at its place (at most 65,536)."""

    def half_round(v: Column, k: Column) -> Column:
        other = F.filter(v, lambda x, i: i % 2 != k % 2)
        digest = F.sha2(F.concat_ws(",", F.lit(key), k, F.size(v), F.array_join(other.cast("array<string>"), ",")), 512)

        def mixed(d: Column) -> Column:
            def place(x: Column, i: Column) -> Column:
                part = F.conv(F.substring(d, (F.floor(i / 2) % 32 * 4 + 1).cast("int"), F.lit(4)), 16, 10).cast("int")
                return F.when(i % 2 == k % 2, (x + part) % F.get(radices, i)).otherwise(x)

            return F.transform(v, place)

        return F.get(F.transform(F.array(digest), mixed), 0)

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), values, half_round)


def _letters(value: Column, key: str) -> Column:
    """Letters and ASCII digits permuted within their kind; other characters stay."""
    chars = F.split(value, "")

    def kinds(digit: Column, lower: Column, upper: Column, other: Column) -> Column:
        def by_char(c: Column) -> Column:
            return (
                F.when(c.rlike("[0-9]"), digit).when(c.rlike("[a-z]"), lower).when(c.rlike("[A-Z]"), upper).otherwise(other)
            )

        return by_char

    base = kinds(F.lit(48), F.lit(97), F.lit(65), F.lit(0))
    radix = kinds(F.lit(10), F.lit(26), F.lit(26), F.lit(1))
    values = F.transform(chars, lambda c: F.when(base(c) > 0, F.ascii(c) - base(c)).otherwise(0))
    moved = permute(values, F.transform(chars, radix), key)
    back = F.zip_with(chars, moved, lambda c, v: F.when(base(c) > 0, F.char(base(c) + v)).otherwise(c))
    return F.array_join(back, "")


def _refilled(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced by ``digits``, in order; separators stay."""

    def step(done: Column, c: Column) -> Column:
        digit = c.rlike("[0-9]")
        out = F.concat(done["out"], F.when(digit, F.substring(digits, done["at"], F.lit(1))).otherwise(c))
        return F.struct((done["at"] + digit.cast("int")).alias("at"), out.alias("out"))

    start = F.struct(F.lit(1).alias("at"), F.lit("").alias("out"))
    return F.aggregate(F.split(value, ""), start, step, lambda done: done["out"])


def _luhn_sum(digits: Column) -> Column:
    """Sum of the Luhn check over a number's digits, the last one counting once."""

    def weigh(c: Column, i: Column) -> Column:
        d = c.cast("int")
        return F.when(i % 2 == 0, d).otherwise(F.when(d > 4, 2 * d - 9).otherwise(2 * d))

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), weigh), F.lit(0), lambda a, b: a + b)


def _personal(text: Column) -> Column:
    """The pattern that finds the personal data of ``text``, its valid card numbers spelled out.

    Other numbers may stand a blank or hyphen away from a card's, so every run of 13 to 19 digits between separators
    is checked; of valid ones that begin at the same place, the longest is taken. Numbers in the format of a card
    that hold no personal data are found too, and stay.
    """
    numbers = F.array_join(F.regexp_extract_all(text, F.lit(r"\d(?:[ -]?\d){12,}+"), F.lit(0)), "|")
    runs = [
        F.regexp_extract_all(numbers, F.lit(rf"(?<!\d)(?=(\d(?:[ -]?\d){{{more}}})(?!\d))"), F.lit(1))
        for more in range(18, 11, -1)
    ]
    valid = F.filter(F.array_distinct(F.concat(*runs)), lambda run: _luhn_sum(F.regexp_replace(run, r"\D", "")) % 10 == 0)
    cards = F.when(F.size(valid) > 0, F.concat(F.lit(r"(?<![\d+])(?:"), F.array_join(valid, "|"), F.lit(r")(?!\d)|")))

    def pattern(cards: Column) -> Column:
        found = F.concat(F.lit(f"{BEFORE_CARDS}|"), cards, F.lit(PHONE))
        return F.concat(found, F.lit(r"|(?<![\d+])\d(?:[ -]?(?!"), found, F.lit(r")\d){12,18}(?!\d)"))

    with_cards = F.get(F.transform(F.array(F.coalesce(cards, F.lit(""))), pattern), 0)
    return F.when(text.rlike(CARD), with_cards).otherwise(F.lit(f"{BEFORE_CARDS}|{PHONE}"))


def _card(value: Column, key: str) -> Column:
    """All digits but the last permuted, the last one making the check valid; failing numbers stay."""
    digits = F.regexp_replace(value, r"\D", "")
    body = _letters(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
    total = _luhn_sum(F.concat(body, F.lit("0")))
    new = F.concat(body, ((10 - total % 10) % 10).cast("string"))
    return F.when(_luhn_sum(digits) % 10 == 0, _refilled(value, new)).otherwise(value)


def _address(value: Column, key: str) -> Column:
    parts = F.split(value, r"\.").cast("array<int>")
    moved = permute(parts, F.transform(parts, lambda _: F.lit(256)), key)
    return F.when(F.forall(parts, lambda p: p < 256), F.array_join(moved.cast("array<string>"), ".")).otherwise(value)


def _date(value: Column, key: str) -> Column:
    days = F.datediff(value.try_cast("date"), F.lit(CYCLE_START).cast("date"))
    day = F.pmod(days, F.lit(CYCLE_DAYS))
    halves = F.array(F.floor(day / CYCLE_STEP).cast("int"), (day % CYCLE_STEP).cast("int"))
    moved = permute(halves, F.array(F.lit(CYCLE_DAYS // CYCLE_STEP), F.lit(CYCLE_STEP)), key)
    new = F.date_add(F.lit(CYCLE_START).cast("date"), days - day + F.get(moved, 0) * CYCLE_STEP + F.get(moved, 1))
    return F.coalesce(new.cast("string"), value)


def pseudonym(value: Column, key: str) -> Column:
    """Pseudonym of one value found; numbers and dates that are not valid stay."""
    country = F.regexp_extract(value, r"^(?:\+\d{1,3}(?=\D))?", 0)
    rest = F.substring(value, F.length(country) + 1, F.length(value))
    return (
        F.when(value.contains("@"), F.concat(_letters(F.substring_index(value, "@", 1), key), F.lit("@"), F.substring_index(value, "@", -1)))
        .when(value.rlike(f"^{DATE}$"), _date(value, key))
        .when(value.rlike(f"^{ADDRESS}$"), _address(value, key))
        .when(value.rlike(f"^(?:{CARD})$"), _card(value, key))
        .otherwise(F.concat(country, _refilled(rest, _letters(F.regexp_replace(rest, r"\D", ""), key))))
    )


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced, and ``n_personal``, the values found."""
    docs = docs.withColumn("n_personal", _personal(F.col("text")))
    pattern = F.col("n_personal")
    count = F.coalesce(F.regexp_count("text", pattern), F.lit(0)).cast("long")
    between = F.split("text", pattern, -1)
    new = F.transform(F.regexp_extract_all("text", pattern, F.lit(0)), lambda value: pseudonym(value, key))
    pieces = F.zip_with(between, new, lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    text = F.when(count > 0, F.array_join(pieces, "")).otherwise(F.col("text"))
    return docs.withColumns({"text": text, "n_personal": count})


def pseudonymised_documents(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """Every document with its personal data replaced.

    ``key`` defaults to the session's ``spark.tablescope.pseudonyms.key``. Where that is unset, a new key is drawn:
    equal values are then linked within this result, but not with those of other runs.
    """
    key = key or spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymise(docs, key)
