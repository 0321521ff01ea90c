"""How the sources of a corpus differ in their words, language by language.

Counting terms by source shuffles far more strings than the answer holds.  Here only 64-bit digests of
terms travel; their spelling stays behind in the staged counts.

1. *Count.*  Each task counts its terms and writes digest, spelling and counts.
2. *Choose.*  Digests in enough documents of a language stay.
3. *Check.*  The least and the greatest spelling of each digest that stays tell whether two terms share
   it.  Such a digest is split: its terms are chosen again by spelling.
4. *Compare.*  Terms that stay have numbers.  Spelling is joined back for those that are reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.arrays import Texts, hash_spans, slices
from landfall.llm.documents import documents, few
from landfall.session import stage

#: Bytes that part terms: all of ASCII but the letters.
BETWEEN = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_CELLS = 1 << 22  # most numbers held at once when sources are compared
_BLOCK = 4096  # terms compared by one task, if there are no more sources than that


def _terms(texts: Texts) -> pa.DictionaryArray:
    """Every term of a batch in lower case."""
    letters = _LOWER[texts.data[:len(texts.space)][~texts.space]]
    ends = np.append(0, np.cumsum(texts.size)).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(letters)]).dictionary_encode()


class TermCounts:
    """Occurrences and documents of each term and group, over the batches of a task."""

    def __init__(self, digest_bits: int):
        self.shift = np.uint64(64 - digest_bits)
        self.groups: dict[tuple[str, str], int] = {}
        self.terms: dict[bytes, int] = {}
        self.held: list[np.ndarray] = []

    def add(self, batch: pa.RecordBatch) -> None:
        texts = Texts(batch.column("text"), BETWEEN)
        found = _terms(texts)
        number = np.array([self.terms.setdefault(t, len(self.terms)) for t in found.dictionary.to_pylist()], np.int64)
        group = np.array([self.groups.setdefault(g, len(self.groups)) for g in zip(*(batch.column(c).to_pylist() for c in ("lang", "source")))], np.int64)
        pairs, count = np.unique(texts.owner() << 32 | number[found.indices.to_numpy()], return_counts=True)
        self.held.append(self._sum(group[pairs >> 32] << 32 | pairs & 0xFFFFFFFF, count, np.ones_like(count)))

    @staticmethod
    def _sum(keys: np.ndarray, *values: np.ndarray) -> np.ndarray:
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        return np.stack([keys[first], *(np.add.reduceat(v[order], first) if len(first) else v for v in values)])

    def size(self) -> int:
        return sum(h.shape[1] for h in self.held) + len(self.terms)

    def flush(self) -> Iterator[pa.RecordBatch]:
        keys, count, docs = self._sum(*np.concatenate(self.held, 1)) if self.held else np.zeros((3, 0), np.int64)
        spelling, groups = list(self.terms), list(self.groups)
        size = np.array([len(t) for t in spelling], np.int64)
        joined = np.frombuffer(b"".join(spelling) + bytes(8), np.uint8)
        digest = (hash_spans(joined, np.cumsum(size) - size, size) >> self.shift).view(np.int64)
        spelled = pa.array(spelling, pa.binary()).cast(pa.string())
        langs = {lang: k for k, lang in enumerate(dict.fromkeys(lang for lang, _ in groups))}
        names, sources = pa.array(list(langs), pa.string()), pa.array([source for _, source in groups], pa.string())

        group, term = keys >> 32, keys & 0xFFFFFFFF
        entry = np.array([langs[lang] for lang, _ in groups], np.int64)[group] << 32 | term if groups else keys
        order = np.argsort(entry, kind="stable")
        group, count, docs, entry = group[order], count[order], docs[order], entry[order]
        first = np.flatnonzero(np.diff(entry, prepend=-1))
        stops = np.append(first, len(entry))
        for a in range(0, len(first), 100_000):
            own = stops[a:a + 100_001]
            part, at = slice(own[0], own[-1]), entry[own[:-1]]
            offsets = pa.array((own - own[0]).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [names.take(pa.array(at >> 32)), pa.array(digest[at & 0xFFFFFFFF]), spelled.take(pa.array(at & 0xFFFFFFFF)),
                 pa.array(np.add.reduceat(docs[part], own[:-1] - own[0])), pa.ListArray.from_arrays(offsets, sources.take(pa.array(group[part]))),
                 pa.ListArray.from_arrays(offsets, pa.array(count[part]))], ["lang", "digest", "term", "docs", "sources", "counts"])
        self.groups, self.terms, self.held = {}, {}, []


def term_counts(rows: DataFrame, digest_bits: int = 64, most_held: int = 3_000_000) -> DataFrame:
    """``lang``, ``digest``, ``term``, ``docs``, and its ``counts`` in each of ``sources``, counted within each task.

    ``rows`` has ``lang``, ``source`` and ``text``, none of them null.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = TermCounts(digest_bits)
        for batch in slices(batches, max_bytes=4_000_000):
            counts.add(batch)
            if counts.size() > most_held:
                yield from counts.flush()
        yield from counts.flush()

    return rows.mapInArrow(count, "lang string, digest long, term string, docs long, sources array<string>, counts array<long>")


def common_terms(counts: DataFrame, least_docs: int) -> DataFrame:
    """``lang``, ``digest``, ``term`` and ``shared`` of every term in at least ``least_docs`` documents of a language.

    ``shared`` tells that the digest stands for more than one term.
    """
    spark, enough = counts.sparkSession, F.sum("docs") >= least_docs
    often = stage(spark, counts.groupBy("lang", "digest").agg(enough.alias("often")).where("often").drop("often"), "terms-often")
    spelled = stage(spark, counts.join(few(often), ["lang", "digest"]).groupBy("lang", "digest")
                    .agg(F.min("term").alias("term"), F.max("term").alias("last")), "terms-spelled")
    shared = (counts.join(few(spelled.where("term < last").select("lang", "digest")), ["lang", "digest"])
              .groupBy("lang", "digest", "term").agg(enough.alias("often")).where("often"))
    return (spelled.where("term = last").select("lang", "digest", "term", F.lit(False).alias("shared"))
            .union(shared.select("lang", "digest", "term", F.lit(True))))


def _share(count: str, total: str) -> Column:
    """A smoothed share in billionths, in exact arithmetic: 1 + floor(10^9 * (count + 5) / (total + 5 * terms))."""
    return F.expr(f"1 + (cast(1000000000 as decimal(10, 0)) * ({count} + 5)) div nullif({total} + 5 * terms, 0)")


def source_distances(groups: DataFrame, counts: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` (another source) and ``value``: the sum of |p - q| over all terms of the language.

    ``groups``: ``lang``, ``source``, ``total``, ``terms``.  ``counts``: ``lang``, ``source``, ``number``, ``p`` where a
    term occurs.  A language is cut into blocks of terms, and its sources into tiles, so that a task holds a bounded table.
    """
    size = groups.groupBy("lang").agg(F.count("*").alias("sources"), F.first("terms").alias("terms"))
    block = F.greatest(F.lit(1), F.least(_CELLS / F.col("sources"), F.greatest("sources", F.lit(_BLOCK))))
    cells = size.select("lang", F.greatest(F.lit(1), F.ceil(F.col("terms") / block)).alias("blocks"),
                        F.greatest(F.lit(1), F.ceil(F.col("sources") * F.col("sources") / _CELLS)).alias("tiles"))
    upto = lambda c: F.explode(F.sequence(F.lit(0).cast("long"), F.col(c) - 1))
    every = cells.select("*", upto("blocks").alias("block")).select("*", upto("tiles").alias("tile"))
    heads = groups.join(every, "lang").select("lang", "block", "tile", "tiles", "source", F.lit(None).cast("long").alias("number"), _share("0", "total").alias("p"))
    body = (counts.join(cells, "lang").select("*", upto("tiles").alias("tile"))
            .select("lang", F.pmod(F.xxhash64("number"), "blocks").alias("block"), "tile", "tiles", "source", "number", "p"))

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        term, p = rows.column("number").to_numpy(), rows.column("p").fill_null(0).to_numpy()
        head = rows.column("number").is_null().to_numpy()
        name = np.array(rows.column("source").to_pylist(), object)
        names = np.sort(name[head])
        row = np.searchsorted(names, name)
        base = np.zeros(len(names), np.int64)
        base[row[head]] = p[head]
        found, column = np.unique(term[~head], return_inverse=True)
        table = np.repeat(base[:, None], len(found), 1)
        table[row[~head], column] = p[~head]
        own = np.arange(rows.column("tile")[0].as_py(), len(names), rows.column("tiles")[0].as_py())
        value = [np.abs(table - table[k]).sum(1) for k in own]
        return pa.table({"lang": pa.array([rows.column("lang")[0].as_py()] * (len(own) * len(names)), pa.string()),
                         "source": pa.array(np.repeat(names[own], len(names)), pa.string()), "item": pa.array(np.tile(names, len(own)), pa.string()),
                         "value": pa.array(np.concatenate(value) if value else np.zeros(0, np.int64))})

    return (heads.union(body).groupBy("lang", "block", "tile").applyInArrow(compare, "lang string, source string, item string, value long")
            .where("source != item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def compare_sources(docs: DataFrame, least_docs: int = 30, most_terms: int = 50, digest_bits: int = 64) -> DataFrame:
    """How far the sources of each language are apart, and the terms each of them uses most above the language's share.

    Columns: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.  Part ``pair`` has a row for every other source
    of the language, part ``term`` up to ``most_terms`` terms.  A term is a run of letters or other characters
    beyond ASCII, with A-Z in lower case; terms in fewer than ``least_docs`` documents of a language don't count.

    Null texts, languages and sources count as empty.  Repeated rows are documents of their own; ids are not
    used.  Items with equal values are ranked by their bytes.  No documents give no rows.
    """
    spark = docs.sparkSession
    rows = docs.select(*(F.coalesce(docs[c].cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = stage(spark, term_counts(rows, digest_bits), "terms")
    common = stage(spark, common_terms(counts, least_docs).withColumn("number", F.monotonically_increasing_id()), "terms-common")
    kept = ["lang", "number", "sources", "counts"]
    plain = counts.drop("term").join(few(common.where("not shared").select("lang", "digest", "number")), ["lang", "digest"]).select(kept)
    split = counts.join(few(common.where("shared").select("lang", "digest", "term", "number")), ["lang", "digest", "term"]).select(kept)
    each = plain.union(split).select("lang", "number", F.inline(F.arrays_zip(F.col("sources").alias("source"), F.col("counts").alias("n"))))
    used = stage(spark, each.groupBy("lang", "source", "number").agg(F.sum("n").alias("n")), "terms-used")

    terms = common.groupBy("lang").agg(F.count("*").alias("terms"))
    groups = stage(spark, rows.select("lang", "source").distinct()
                   .join(used.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
                   .join(terms, "lang", "left").fillna(0, ["total", "terms"]), "term-groups")
    shares = used.join(groups, ["lang", "source"]).select("lang", "source", "number", _share("n", "total").alias("p"))
    pairs = source_distances(groups, shares)

    whole = groups.groupBy("lang").agg(F.sum("total").alias("total"), F.first("terms").alias("terms"))
    usual = used.groupBy("lang", "number").agg(F.sum("n").alias("n")).join(whole, "lang").select("number", _share("n", "total").alias("q"))
    above = shares.join(usual, "number").where("p > q").select("lang", "source", "number", (F.col("p") - F.col("q")).alias("value"))
    group = Window.partitionBy("lang", "source")
    near_top = above.withColumn("rank", F.rank().over(group.orderBy(F.desc("value")))).where(F.col("rank") <= most_terms)
    order = group.orderBy(F.desc("value"), "item")
    top = (near_top.join(common.select("number", F.col("term").alias("item")), "number")
           .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most_terms))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumns({"part": F.lit("pair"), "rank": F.row_number().over(order)}).select(columns)
            .union(top.withColumn("part", F.lit("term")).select(columns)))


def document_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """The divergence of all sources in the ``documents`` table."""
    return compare_sources(documents(spark, folder))
