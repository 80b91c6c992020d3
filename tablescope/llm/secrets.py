"""Secret scanning with a trigram inverted index.

Every rule is a regular expression. From its syntax tree follows a Boolean
trigram query: the trigrams that any matching text must hold. An inverted
index over those trigrams gives the candidate documents of each rule, and only
they are searched with the expression itself. A rule without mandatory
trigrams (a run of hexadecimal digits, say) searches every text.

NULL text counts as empty. Rows that share a ``doc_id``, NULL included, share
their postings, which can only add candidates: every row is verified on its
own text, so repeated rows give repeated results.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from re import _constants as syntax
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_corpus


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    # A run of at least 24 digits is the same as any run with shorter ones dropped.
    Rule("hex", r"[0-9a-f]{24,}", least=24),
)
# The base64 text of a key: long runs, also when quoted, indented or with escaped line breaks, and a short last line.
# Repeats are possessive, so that a long key needs no stack. Without a BEGIN line they are limited, so that other base64
# text is passed quickly.
_BREAK = r"""(?:[\s>"',]|\\[nrt])"""
_RUN = rf"(?:{_BREAK}*+[A-Za-z0-9+/=]{{16,}}+)"
_LAST = rf"(?:(?:[\r\n]|\\[nr]){_BREAK}*+[A-Za-z0-9+/]{{1,15}}+={{0,2}}+(?=[ \"',]*+(?:[\r\n\\]|$)))?+"
_BEGIN, _END = (rf"-----{side} [A-Z ]*PRIVATE KEY-----" for side in ("BEGIN", "END"))
_HEADERS = rf"(?:{_BREAK}*+(?:Proc-Type|DEK-Info): ?[^\s\\]*+)*+"
# A key whose BEGIN or END line is cut off is still one.
PRIVATE_KEY = (
    rf"{_BEGIN}(?:(?:[^-]++|-(?!----))*+{_END}|{_HEADERS}(?:{_RUN}++{_LAST})?+)"
    rf"|(?:(?<![A-Za-z0-9+/=\\])|(?<=\\[nrt])){_RUN}{{1,256}}+(?:{_BREAK}++[A-Za-z0-9+/=]{{1,15}}+)?+{_BREAK}*+{_END}"
)
RULES = (
    *BASE_RULES,
    Rule("private_key", PRIVATE_KEY),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)

_GAP = "\0"


def _ways(tree, limit: int = 64) -> set[str]:
    """The texts a syntax tree can match, with a gap where characters are not fixed."""
    ways = {""}
    for op, arg in tree:
        if op is syntax.LITERAL:
            parts = {chr(arg).lower()}
        elif op is syntax.SUBPATTERN:
            parts = _ways(arg[-1], limit)
        elif op is syntax.BRANCH:
            parts = set().union(*(_ways(branch, limit) for branch in arg[1]))
        elif op is syntax.MAX_REPEAT and arg[0] <= 1:
            once = _ways(arg[2], limit)
            more = once if arg[1] == 1 else {way + _GAP for way in once}
            parts = more | ({""} if arg[0] == 0 else set())
        else:
            parts = {_GAP}
        ways = {re.sub(f"{_GAP}+", _GAP, way + part) for way in ways for part in parts}
        if len(ways) > limit:
            ways = {_GAP}
    return ways


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """Sets of lower-case trigrams, one of which lies whole in any matching text.

    None when some match needs no trigram, so that every text must be searched.
    """
    runs = [way.split(_GAP) for way in _ways(_parser.parse(pattern))]
    query = {frozenset(run[i : i + 3] for run in way for i in range(len(run) - 2)) for way in runs}
    if frozenset() in query:
        return None
    return sorted((q for q in query if not any(other < q for other in query)), key=sorted)


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``doc_id`` and ``rules``: the indexed rules whose trigram query each document meets."""
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))}
    grams = sorted(set().union(*(way for query in queries.values() for way in query)))
    lowered = F.lower("text")
    postings = docs.select(
        "doc_id",
        F.explode(F.array_compact(F.array(*(F.when(lowered.contains(g), F.lit(g)) for g in grams)))).alias("gram"),
    )
    held = postings.groupBy("doc_id").agg(F.collect_set("gram").alias("grams"))

    def meets(query: list[frozenset[str]]) -> Column:
        each = (F.size(F.array_except(F.array(*map(F.lit, sorted(way))), "grams")) == 0 for way in query)
        return reduce(Column.__or__, each)

    met = F.array_compact(F.array(*(F.when(meets(query), F.lit(kind)) for kind, query in queries.items())))
    return held.select(F.col("doc_id").alias("candidate_id"), met.alias("rules")).filter(F.size("rules") > 0)


def _spans(rule: Rule, order: int) -> Column:
    """Spans of a rule's matches in ``text``: start, order of the rule, end, kind."""
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(
        F.split("text", rule.pattern, -1).alias("before"),
        F.regexp_extract_all("text", pattern, F.lit(0)).alias("hit"),
        F.regexp_extract_all("text", pattern, F.lit(rule.group)).alias("value"),
    )
    empty = F.array().cast("array<struct<start:int,rule:int,end:int,kind:string>>")

    def step(at: Column, x: Column) -> Column:
        begin = at["at"] + F.length(x["before"])
        end = begin + F.coalesce(F.length(x["hit"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(order).alias("rule"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        longer = F.when(F.length(x["value"]) >= rule.least, F.array_append(at["spans"], span)).otherwise(at["spans"])
        return F.struct(end.alias("at"), longer.alias("spans"))

    return F.aggregate(found, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step, lambda at: at["spans"])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``secrets``: start, rule, end and kind of each span, by start and rule.

    Positions are code points, ends exclusive. A column of ``docs`` named
    ``secrets`` is replaced; ``candidate_id`` and ``rules`` are left out.
    """
    docs = docs.drop("secrets", "candidate_id", "rules").withColumn("text", F.coalesce("text", F.lit("")))
    found = candidates(docs.select("doc_id", "text"), rules)
    joined = docs.join(found, docs["doc_id"].eqNullSafe(found["candidate_id"]), "left")
    none = F.array().cast("array<struct<start:int,rule:int,end:int,kind:string>>")
    by_rule = []
    for order, rule in enumerate(rules):
        searched = F.array_contains("rules", rule.kind) if trigram_query(rule.pattern) else F.lit(True)
        by_rule.append(F.when(searched & F.col("text").rlike(rule.pattern), _spans(rule, order)).otherwise(none))
    return joined.withColumn("secrets", F.sort_array(F.flatten(F.array(*by_rule)))).drop("candidate_id", "rules")


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret span of ``text`` replaced by ``mark``; overlapping spans get one mark."""

    def step(done: Column, span: Column) -> Column:
        apart = span["start"] >= done["at"]
        between = F.substring("text", done["at"] + 1, span["start"] - done["at"])
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(apart, F.concat(done["out"], between, F.lit(mark))).otherwise(done["out"]).alias("out"),
        )

    def rest(done: Column) -> Column:
        return F.concat(done["out"], F.substring("text", done["at"] + 1, F.length("text")))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.when(F.size("secrets") > 0, F.aggregate("secrets", start, step, rest)).otherwise(F.col("text"))
    return find_secrets(docs, rules).withColumn("text", clean).drop("secrets")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the base kinds, a digest of their spans, and all spans.

    Spans are written ``kind:start:end``, by start and then kind, joined by commas.
    """
    found = find_secrets(read_corpus(spark, data_dir, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["rule"] < len(BASE_RULES))
    return found.select(
        "doc_id",
        *(count(rule.kind) for rule in BASE_RULES),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
