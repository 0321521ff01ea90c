"""Personal data in texts: patterns, and a span classifier trained by weak supervision.

Four kinds of data are found by fixed patterns and always count.  Wider patterns propose more
spans: national phone numbers, disguised addresses and secrets such as access tokens.  Three
labelers vote on every span or abstain: one on its format, one by lists of known endings and
prefixes, one by the word before it.  Expectation-maximisation over the counted vote patterns
estimates how reliable each labeler is; the resulting probabilities train a naive Bayes
classifier on span features, which decides on the proposed spans.

Everything is DataFrame functions.  Spans stay in arrays beside their document, so the only
shuffles are those of small counts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.documents import documents
from landfall.session import stage

BASE = ("email", "ip", "card", "phone")
KINDS = (*BASE, "secret")

# Each pattern finds what its plain form would, but never tries a run of characters twice.
_LOCAL = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PROPOSED = (r"(?<![0-9+])(?:\([0-9]{3}\)|[0-9]{3})[\x20.-][0-9]{3}[.-][0-9]{4}(?![0-9])"
            r"|(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
            r"|(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{24,}+")
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

# Known endings and prefixes, and words that announce or rule out personal data.
DOMAINS = "com|org|net|edu|gov|io|info|de|fr|es|it|uk|eu|ch|at|nl"
CALLING_CODES = "1|33|34|39|41|43|44|49"
ANNOUNCING = "mail|email|contact|phone|tel|telephone|call|mobile|card|visa|ip|host|server|token|key|secret|password|passwd|api"
UNRELATED = "version|chapter|section|figure|table|isbn|page|part"

_SPAN = "array<struct<start:int,kind:int,end:int,value:string,before:string>>"
PAGE = 4096
BLOCK = 256


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def running(items: Column, step: Callable[[Column, Column], Column]) -> Column:
    """The numbers that ``step`` makes of the one before, at first 0, and each of ``items``.

    Appending to an array copies it.  So the numbers are gathered in blocks and joined once, and the
    time grows with the number of items and not with its square.
    """
    def block(done: Column, number: Column) -> Column:
        last = F.slice(F.element_at(done, -1), -1, 1)
        return F.aggregate(F.slice(items, number * BLOCK + 1, F.lit(BLOCK)), last,
                           lambda ends, item: F.concat(ends, F.array(step(F.element_at(ends, -1), item))))

    numbers = F.sequence(F.lit(0), F.floor((F.size(items) - 1) / BLOCK).cast("int"))
    blocks = F.aggregate(numbers, F.array(F.array(F.lit(0))), lambda done, number: F.concat(done, F.array(block(done, number))))
    return F.when(F.size(items) > 0, F.flatten(F.transform(blocks, lambda part: F.slice(part, F.lit(2), F.lit(BLOCK))))).otherwise(
        F.array().cast("array<int>"))


def count_first(items: Column, holds: Callable[[Column], Column]) -> Column:
    """How many of the first ``items`` satisfy ``holds``, which no item does after one that does not: a binary search."""
    steps = F.array(*(F.lit(1 << k) for k in range(30, -1, -1)))
    return F.aggregate(steps, F.lit(0), lambda n, step: F.when(
        (step <= F.size(items) - n) & holds(F.get(items, n + step - 1)), n + step).otherwise(n))


def located(text: Column, pattern: str) -> Column:
    """Matches of ``pattern`` as (start, end, value, before), counted in characters; ``before`` is the text
    up to 24 characters before the match, since the last one."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    empty = F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")

    def spans(pairs: Column) -> Column:
        ends = running(pairs, lambda end, pair: end + F.length(pair["gap"]) + F.length(pair["value"]))
        return F.zip_with(pairs, ends, lambda pair, end: F.struct(
            (end - F.length(pair["value"])).alias("start"), end.alias("end"), pair["value"].alias("value"),
            F.right(pair["gap"], F.lit(24)).alias("before")))

    pairs = F.zip_with(found, F.slice(gaps, F.lit(1), F.size(found)), lambda v, g: F.struct(v.alias("value"), g.alias("gap")))
    return F.when(F.size(found) > 0, _let(pairs, spans)).otherwise(empty)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid_ip(span: Column) -> Column:
    return span["value"].rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")


def _valid_card(span: Column) -> Column:
    digits = _digits(span["value"])
    return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)


def _valid_phone(span: Column) -> Column:
    return F.length(_digits(span["value"])).between(9, 15)


_VALID = {"ip": _valid_ip, "card": _valid_card, "phone": _valid_phone}


def _typed(spans: Column, kind: Callable[[Column], Column]) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), kind(s["value"]).cast("int").alias("kind"), s["end"].alias("end"),
                                                 s["value"].alias("value"), s["before"].alias("before")))


def _number(number: int, value: Column) -> Column:
    return F.lit(number)


def with_spans(docs: DataFrame) -> DataFrame:
    """Add ``_base`` and ``_proposed`` spans of the column ``_text``.  A cheap test spares most texts most patterns."""
    marks = {"email": "@", "ip": ".", "phone": "+"}
    text = F.col("_text")
    found = docs
    for number, kind in enumerate(BASE):
        spans = located(text, PATTERNS[kind])
        spans = _typed(F.filter(spans, _VALID[kind]) if kind in _VALID else spans, partial(_number, number))
        if kind in marks:
            spans = F.when(text.contains(marks[kind]), spans)
        found = found.withColumn(f"_{kind}", F.coalesce(spans, F.array().cast(_SPAN)))
    found = found.withColumn("_base", F.array_sort(F.concat(*(F.col(f"_{kind}") for kind in BASE))))
    proposed = _typed(located(text, PROPOSED), lambda v: F.when(v.rlike(r"[(\[]at[)\]]"), F.lit(0)).when(
        v.rlike("^[0-9(]+[^0-9A-Za-z]"), F.lit(3)).otherwise(F.lit(4)))

    def meets(span: Column, others: Column) -> Column:
        """Whether ``span`` overlaps one of ``others``, which are apart from each other and in order."""
        after = F.get(others, count_first(others, lambda o: o["end"] <= span["start"]))
        return F.coalesce(after["start"] < span["end"], F.lit(False))

    fresh = F.filter(proposed, lambda p: ~F.when(p["kind"] == 0, meets(p, F.col("_email"))).when(
        p["kind"] == 3, meets(p, F.col("_phone"))).otherwise(F.lit(False)))
    return found.withColumn("_proposed", fresh).drop(*(f"_{kind}" for kind in BASE))


def votes(span: Column) -> list[Column]:
    """Each labeler's vote: 1 for personal data, 0 against, -1 for none."""
    kind, value, digits = span["kind"], span["value"], _digits(span["value"])
    word = F.lower(F.regexp_extract(span["before"], r"([A-Za-z]+)[^A-Za-z]*$", 1))
    shape = (F.when(kind == 0, value.rlike(r"\.[A-Za-z]{2,}$")).when(kind == 3, F.length(digits) >= 10)
             .when(kind == 4, value.rlike("[0-9].*[0-9].*[0-9]") & value.rlike("[A-Za-z]") & ~value.rlike("--|__")).otherwise(F.lit(True)))
    known = (F.when(kind == 0, value.rlike(rf"(?i)\.(?:{DOMAINS})$")).when(kind == 1, ~value.rlike(r"^(?:0|127|255)\."))
             .when(kind == 2, value.rlike("^[3-6]")).when((kind == 3) & value.startswith("+"), value.rlike(rf"^\+(?:{CALLING_CODES})")))
    context = F.when(word.rlike(f"^(?:{ANNOUNCING})$"), F.lit(True)).when(word.rlike(f"^(?:{UNRELATED})$"), F.lit(False))
    return [F.coalesce(v.cast("int"), F.lit(-1)) for v in (shape, known, context)]


def span_features(span: Column) -> Column:
    """What the classifier sees of a span: its kind with its size, its digits, its votes and what stands before it."""
    kind, value = span["kind"].cast("string"), span["value"]
    share = F.floor(4 * F.length(_digits(value)) / F.greatest(F.length(value), F.lit(1)))
    size = F.least(F.floor(F.length(value) / 8), F.lit(8))
    before = F.regexp_extract(F.rtrim(span["before"]), r"([^A-Za-z0-9\s])$", 1)
    return F.array(F.concat(F.lit("size"), kind, size), F.concat(F.lit("digits"), kind, share),
                   F.concat(F.lit("before"), F.when(before == "", F.lit("")).when(before.isin('"', "'", "=", ":"), before).otherwise(F.lit("?"))),
                   *(F.concat(F.lit(f"vote{k}="), v) for k, v in enumerate(votes(span))))


@dataclass
class SpanClassifier:
    """Log odds that a span is personal data: ``prior`` plus those of its features."""

    prior: float = 0.0
    odds: dict[str, float] = field(default_factory=dict)

    def accepts(self, span: Column) -> Column:
        if not self.odds:
            return F.lit(False)
        table = F.create_map(*(F.lit(x) for pair in sorted(self.odds.items()) for x in pair))
        return F.aggregate(span_features(span), F.lit(self.prior), lambda s, f: s + F.coalesce(F.element_at(table, f), F.lit(0.0))) > 0


def _posterior(prior: float, right: list[tuple[float, float]]) -> Column:
    """Probability of personal data given the votes; ``right``: each labeler's chance to vote for it, if true and if not."""
    yes, no = F.lit(prior), F.lit(1 - prior)
    for k, (true, false) in enumerate(right):
        vote = F.col(f"v{k}")
        yes = yes * F.when(vote == 1, true).when(vote == 0, 1 - true).otherwise(1.0)
        no = no * F.when(vote == 1, false).when(vote == 0, 1 - false).otherwise(1.0)
    return yes / (yes + no)


def train_classifier(spans: DataFrame, rounds: int = 8) -> SpanClassifier:
    """Fit on rows with a ``span``.  Without spans, the classifier accepts nothing."""
    seen = spans.select(span_features(F.col("span")).alias("features"), *(v.alias(f"v{k}") for k, v in enumerate(votes(F.col("span")))))
    counts = stage(spans.sparkSession, seen.groupBy("features", "v0", "v1", "v2").count(), "span-votes")
    prior, right = 0.7, [(0.9, 0.3)] * 3
    for _ in range(rounds):
        p = _posterior(prior, right)
        cast = [(F.col(f"v{k}") == vote) for k in range(3) for vote in (1, 0)]
        sums = counts.agg(F.sum("count"), F.sum(p * F.col("count")),
                          *(F.sum(F.when(hit, q * F.col("count")).otherwise(0.0)) for hit in cast for q in (p, 1 - p))).first()
        if not sums[0]:
            return SpanClassifier()
        prior = (sums[1] + 1) / (sums[0] + 2)
        # Each labeler starts as better than chance, with the weight of ten votes.
        right = [((y1 + 9) / (y1 + y0 + 10), (n1 + 3) / (n1 + n0 + 10)) for y1, n1, y0, n0 in (sums[2 + 4 * k:6 + 4 * k] for k in range(3))]
    p = _posterior(prior, right)
    rows = (counts.select(F.explode("features").alias("feature"), (p * F.col("count")).alias("yes"), ((1 - p) * F.col("count")).alias("no"))
            .groupBy("feature").agg(F.sum("yes"), F.sum("no")).collect())  # features are few by design
    total = {"yes": prior * sums[0], "no": (1 - prior) * sums[0]}
    odds = {f: log((yes + 1) / (total["yes"] + 2)) - log((no + 1) / (total["no"] + 2)) for f, yes, no in rows}
    return SpanClassifier(log(prior / (1 - prior)), odds)


def _written(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` and ``spans`` of every row: arrays of (start, kind number, end, value, before) by start.

    ``spans`` holds the base spans and the proposed ones that the classifier accepts.  Null texts count as empty.
    """
    rows = docs.select("doc_id", F.coalesce(docs["text"].cast("string"), F.lit("")).alias("_text"))
    found = stage(docs.sparkSession, with_spans(rows).drop("_text"), "personal-data")
    model = train_classifier(found.select(F.explode(F.concat("_base", "_proposed")).alias("span")))
    return found.select("doc_id", F.col("_base").alias("base"),
                        F.array_sort(F.concat("_base", F.filter("_proposed", model.accepts))).alias("spans"))


def mask(text: Column, spans: Column) -> Column:
    """The text with each span, or chain of overlapping spans, replaced by the name of its kind in brackets.

    ``spans`` are in order of their start.  The text is taken in pages, each with its own spans, so the
    time grows with its length and not with its square.
    """
    names = F.array(*map(F.lit, KINDS))

    def page(value: Column, number: Column, ordered: Column, reach: Column) -> Column:
        first = number * PAGE
        ended = count_first(reach, lambda end: end <= first)
        near = F.slice(ordered, ended + 1, count_first(ordered, lambda s: s["start"] < first + PAGE) - ended)
        here = F.filter(near, lambda s: s["end"] > first)

        def step(state: Column, s: Column) -> Column:
            start, end = F.greatest(s["start"] - first, F.lit(0)), F.least(s["end"] - first, F.lit(PAGE))
            gap = F.greatest(start - state["at"], F.lit(0))
            name = F.when((s["start"] >= first) & (start >= state["at"]), F.concat(F.lit("["), F.upper(F.element_at(names, s["kind"] + 1)), F.lit("]"))).otherwise("")
            return F.struct(F.greatest(state["at"], end).alias("at"), F.concat(state["out"], F.substring(value, state["at"] + 1, gap), name).alias("out"))

        return F.aggregate(here, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                           lambda s: F.concat(s["out"], F.substring(value, s["at"] + 1, F.lit(PAGE))))

    pages = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PAGE}}}"), F.lit(0))
    masked = _let(spans, lambda ordered: _let(running(ordered, lambda end, s: F.greatest(end, s["end"])), lambda reach: F.array_join(
        F.transform(pages, lambda value, number: page(value, number, ordered, reach)), "")))
    return F.when(F.size(spans) > 0, masked).otherwise(text)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with all personal data in ``text`` masked; null texts stay null, other columns as they are.

    The texts are searched once; the spans are written beside them and serve both the training and the masking.
    """
    columns = docs.columns
    rows = docs.select(F.struct(*columns).alias("_row"), F.coalesce(docs["text"].cast("string"), F.lit("")).alias("_text"))
    found = stage(docs.sparkSession, with_spans(rows).drop("_text"), "personal-data")
    model = train_classifier(found.select(F.explode(F.concat("_base", "_proposed")).alias("span")))
    spans = F.array_sort(F.concat("_base", F.filter("_proposed", model.accepts)))
    masked = found.withColumn("_spans", spans).withColumn("_text", mask(F.col("_row.text").cast("string"), F.col("_spans")))
    return masked.select(*((F.col("_text") if c == "text" else F.col(f"_row.`{c}`")).alias(c) for c in columns))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts per kind, a digest of the base spans, and all spans."""
    found = find_personal_data(documents(spark, folder))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, BASE), F.sha2(_written(F.col("base")), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"))
