"""Repair delimited records whose text was not quoted, so that separators inside values split them.

Which of the surplus separators belong to values is decided for the whole record at once.  A number, date or
binary field holds none and has its own form.  Text fields are scored by what the column holds in whole
records: its common values, and the kinds and number of characters of the others.  Dynamic programming finds
the likeliest ways to deal the pieces to the columns.  If no way is clearly the likeliest, the record
stays in quarantine.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.dialect import SEPARATOR
from landfall.session import stage

#: The form of values that are not text, by the first word of their type in the source.
FORMS = {"int": r"-?\d*", "tinyint": r"-?\d*", "smallint": r"-?\d*", "bigint": r"-?\d*", "decimal": r"-?[\d.]*(E-?\d+)?",
         "timestamp": r"(\[[0-9A-F ]*\])?", "image": r"(\[[0-9A-F ]*\])?", "binary": r"(\[[0-9A-F ]*\])?",
         "to_text": r"(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)?", "to_date": r"(\d{4}-\d\d-\d\d)?"}
_KINDS = [re.compile(p) for p in (r"[0-9]", r"[a-z]", r"[A-Z]", r"\s", r"[^0-9A-Za-z\s]")]
SURE = 0.95  # how likely the best repair must be
WAYS = 12  # ways kept for each number of pieces used


def kinds(value: str) -> str:
    """Which kinds of characters a value has."""
    return "".join("1" if k.search(value) else "0" for k in _KINDS)


class Columns:
    """What whole records hold in each column."""

    def __init__(self, forms: list[str | None], samples: list[list[str]]):
        self.forms = [form and re.compile(form) for form in forms]
        self.common, self.rare, self.longest = [], [], []
        for values in samples:
            count, rare = defaultdict(int), defaultdict(int)
            for v in values:
                count[v] += 1
            common = {v: n / len(values) for v, n in count.items() if n >= max(3, len(values) / 500)}
            for v in values:
                if v not in common:
                    rare[kinds(v)] += 1
            self.common.append(common)
            self.rare.append({k: n / len(values) for k, n in rare.items()})
            self.longest.append(max((len(v).bit_length() for v in values), default=0))
        # Columns that mostly repeat another one in capitals.
        text = [c for c, form in enumerate(forms) if form is None]
        self.capitals = []
        for a in text:
            for b in text:
                filled = [(x, y) for x, y in zip(samples[a], samples[b]) if x and re.search("[a-z]", x)]
                rate = (1 + sum(x.upper() == y for x, y in filled)) / (2 + len(filled))
                if a != b and len(filled) > 20 and rate > 0.5:
                    self.capitals.append((a, b, math.log(rate), math.log(1 - rate)))

    def score(self, column: int, value: str) -> float:
        """The logarithm of how likely the column holds the value."""
        if self.forms[column]:
            return 0.0 if self.forms[column].fullmatch(value) else -math.inf
        if value != value.strip(" \t"):  # values are trimmed, so such a piece lies inside one
            return -math.inf
        if value in self.common[column]:
            return math.log(self.common[column][value])
        # Whole records show no separators within values, so they don't count; each doubling beyond the usual length does.
        excess = max(0, len(value).bit_length() - self.longest[column])
        return math.log(self.rare[column].get(kinds(value.replace(SEPARATOR, "")), 0) * 0.1 + 1e-6) - excess

    def repair(self, record: str) -> list[str] | None:
        """The values that the record was made from, or None if that isn't clear."""
        pieces, width = record.split(SEPARATOR), len(self.forms)
        surplus = len(pieces) - width
        ways = {0: [(0.0, ())]}  # pieces used: the likeliest ways, as scores and the ends of their values
        for column in range(width):
            longer = defaultdict(list)
            for used, known in ways.items():
                most = 1 if self.forms[column] else 1 + surplus - (used - column)
                for end in range(used + 1, used + most + 1):
                    step = self.score(column, SEPARATOR.join(pieces[used:end]))
                    if step > -math.inf:
                        longer[end] += [(score + step, (*ends, end)) for score, ends in known]
            ways = {end: sorted(found, reverse=True)[:WAYS] for end, found in longer.items()}
        found = []
        for score, ends in ways.get(len(pieces), []):
            values = [SEPARATOR.join(pieces[a:b]) for a, b in zip((0, *ends), ends)]
            for a, b, same, other in self.capitals:
                if re.search("[a-z]", values[a]):
                    score += same if values[a].upper() == values[b] else other
            found.append((score, values))
        if not found:
            return None
        best, values = max(found)
        return values if 1 / sum(math.exp(score - best) for score, _ in found) >= SURE else None


def column_forms(specs: list) -> list[str | None]:
    """The form of each column's values by position, None for text."""
    ordered = sorted(specs, key=lambda s: s.position)
    return [FORMS.get(s.conversion if s.conversion != "none" else re.match(r"\w*", s.source_type.lower())[0]) for s in ordered]


def repair_records(records: DataFrame, specs: list, quarantine: str, sample: int = 5_000) -> DataFrame:
    """Every damaged row of ``records`` with ``n_fields`` and the repaired ``fields``, null if no repair is clear.

    A ``record`` is damaged if it splits into more fields than ``specs`` has columns.  Columns are learned from
    up to ``sample`` records with the right number of fields.  Records without a clear repair are written to
    ``quarantine``.
    """
    width, forms = len(specs), column_forms(specs)
    split = records.withColumn("n_fields", F.size(F.split("record", re.escape(SEPARATOR), -1)))
    whole = split.where(F.col("n_fields") == width).select("record").orderBy(F.xxhash64("record")).limit(sample).collect()
    values = [r.record.split(SEPARATOR) for r in whole]
    columns = Columns(forms, [[v[c] for v in values] for c in range(width)])

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(fields=[columns.repair(r) for r in batch["record"]])

    damaged = split.where(F.col("n_fields") > width)
    schema = damaged.withColumn("fields", F.lit(None).cast("array<string>")).schema
    found = stage(records.sparkSession, damaged.mapInPandas(repair, schema), "repaired-records")
    found.where("fields is null").drop("fields").write.parquet(quarantine)
    return found
