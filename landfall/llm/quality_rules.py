"""Quality rules: a decision list learned from labelled text statistics.

Sequential covering finds one rule after another for the texts labelled as bad.  A rule is a
conjunction of thresholds, grown condition by condition on two thirds of the labelled rows
and pruned on the rest; rows that it covers leave the training set before the next rule is
sought.  The list is emitted as one ordered Spark conditional expression, so applying it is
plain column arithmetic.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.documents import bounded_sample, documents
from landfall.llm.statistics import text_statistics
from landfall.session import stage
from landfall.tables import read_table

#: Ratios that rules may test: name, numerator, denominator.
RATIOS = (
    ("chars_per_word", "word_chars", "n_words"),
    ("symbols_per_char", "n_symbols", "word_chars"),
    ("upper_per_char", "n_upper", "word_chars"),
    ("digits_per_char", "n_digits", "word_chars"),
    ("punctuation_per_word", "n_punctuation", "n_words"),
    ("repeated_words", "n_repeat_words", "n_words"),
    ("duplicate_lines", "n_dup_lines", "n_lines"),
    ("stutters", "n_stutters", "n_words"),
)


@dataclass(frozen=True)
class Condition:
    """``name`` at least (``above``) or less than ``threshold``."""

    name: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.name)
        return value >= self.threshold if self.above else value < self.threshold

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return values[self.name] >= self.threshold if self.above else values[self.name] < self.threshold


Rule = tuple[Condition, ...]


def ratio(numerator: str, denominator: str) -> Column:
    """A ratio of two counts, 0 where the denominator is 0."""
    return F.when(F.col(denominator) > 0, F.col(numerator) / F.col(denominator)).otherwise(F.lit(0.0))


def _covers(rule: Rule, values: dict[str, np.ndarray], n: int) -> np.ndarray:
    return reduce(np.logical_and, (c.holds(values) for c in rule), np.ones(n, bool))


def _next_condition(values: dict[str, np.ndarray], bad: np.ndarray, thresholds: int) -> tuple[float, Condition | None]:
    """The condition with the highest information gain for the bad rows it keeps."""
    before, best, found = np.log2(bad.mean()), 1e-9, None
    for name, column in values.items():
        cuts = np.unique(np.quantile(column, np.linspace(0, 1, thresholds + 1)[1:]))
        order = np.argsort(column)
        bads = np.append(0, np.cumsum(bad[order]))
        below = np.searchsorted(column[order], cuts, "left")
        for above, kept, hits in ((True, len(bad) - below, bads[-1] - bads[below]), (False, below, bads[below])):
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = np.where(hits > 0, hits * (np.log2(hits / kept) - before), 0)
            k = int(np.argmax(gain))
            if gain[k] > best:
                best, found = gain[k], Condition(name, above, float(cuts[k]))
    return best, found


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.8, most_rules: int = 20,
                most_conditions: int = 5, thresholds: int = 64, seed: int = 7) -> list[Rule]:
    """Rules for the bad rows, in the order in which they apply.

    A rule is kept only if at least ``precision`` of the held-back rows that it covers are bad.
    Without bad rows, or with too few rows to tell, the list is empty.
    """
    rules: list[Rule] = []
    order = np.random.default_rng(seed).permutation(len(bad))
    cut = len(order) * 2 // 3
    take = lambda rows: ({k: v[rows] for k, v in values.items()}, bad[rows])
    (grow, grow_bad), (prune, prune_bad) = take(order[:cut]), take(order[cut:])
    while len(rules) < most_rules and grow_bad.any() and prune_bad.any():
        rule, inner, inner_bad = (), grow, grow_bad
        for _ in range(most_conditions):
            if inner_bad.all():
                break
            _, condition = _next_condition(inner, inner_bad, thresholds)
            if condition is None:
                break
            rule = (*(c for c in rule if (c.name, c.above) != (condition.name, condition.above)), condition)
            keep = condition.holds(inner)
            inner, inner_bad = {k: v[keep] for k, v in inner.items()}, inner_bad[keep]

        def worth(candidate: Rule) -> tuple[float, float]:
            hit = _covers(candidate, prune, len(prune_bad))
            good, all_ = prune_bad[hit].sum(), hit.sum()
            return (2 * good - all_) / max(all_, 1), (good + 1) / (all_ + 2)

        if not rule:
            break
        rule = max((rule[:k] for k in range(1, len(rule) + 1)), key=worth)
        if worth(rule)[1] < precision:
            break
        rules.append(rule)
        keep = ~_covers(rule, grow, len(grow_bad))
        grow, grow_bad = {k: v[keep] for k, v in grow.items()}, grow_bad[keep]
        keep = ~_covers(rule, prune, len(prune_bad))
        prune, prune_bad = {k: v[keep] for k, v in prune.items()}, prune_bad[keep]
    return rules


def verdict(rules: list[Rule]) -> Column:
    """Number of the first rule that applies (from 1), or null if the text passes them all."""
    found = F.lit(None).cast("int")
    for number in range(len(rules), 0, -1):
        found = F.when(reduce(Column.__and__, (c.column() for c in rules[number - 1])), F.lit(number)).otherwise(found)
    return found


def with_ratios(statistics: DataFrame) -> DataFrame:
    return statistics.withColumns({name: ratio(a, b) for name, a, b in RATIOS})


def fit_rules(statistics: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> list[Rule]:
    """Learn the list from ``labels`` (doc_id, quality); 0 marks a bad text, null rows are skipped.

    At most about ``most_rows`` labelled texts are used, chosen by a hash of their id.
    """
    labelled = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
    names = [name for name, _, _ in RATIOS]
    rows = (with_ratios(statistics).join(bounded_sample(labelled, "doc_id", most_rows), "doc_id")
            .where("n_words > 0").orderBy("doc_id", "quality", *names).select("quality", *names).collect())
    table = np.array([tuple(r) for r in rows], float).reshape(-1, len(names) + 1)
    return learn_rules({name: table[:, k + 1] for k, name in enumerate(names)}, table[:, 0] == 0)


def filter_by_rules(statistics: DataFrame, rules: list[Rule], least_words: int = 20,
                    most_repeated_percent: int = 30) -> DataFrame:
    """Add ``base_failed`` (too short, or mostly repeated), ``rule`` (the learned rule that rejects
    the text, else null) and ``kept``.  Empty texts fail the base check."""
    failed = ((F.col("n_words") < least_words)
              | (100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words")))
    return (with_ratios(statistics).withColumn("rule", verdict(rules)).drop(*(name for name, _, _ in RATIOS))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of every document: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, rule."""
    statistics = stage(spark, text_statistics(documents(spark, folder)), "text-statistics")
    judged = filter_by_rules(statistics, fit_rules(statistics, read_table(spark, folder, "labels")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "rule")
