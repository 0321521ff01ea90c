"""Mixing sources to target weights by Sainte-Lague apportionment.

Each source's target is its weighted share of all words, but at most ``most_repeats`` times
what it has; what is cut off is shared among the others by weight.  The mix is made of equal
blocks of words.  Blocks go one by one to the highest quotient of target and 1, 3, 5, ...,
first to sources and then, within a source, to its shards.  A shard fills its quota with its
documents in a seeded order, starting over when all are taken.

Everything is DataFrame arithmetic.  A hot source is spread over many shards, and only sums
per shard meet in one window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.documents import documents
from landfall.session import stage

_WORD = r"[^\x20\x09-\x0D]+"
_WORD_AND_SPACE = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between spaces and U+0009 to U+000D; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def source_key(source: Column) -> Column:
    """The source as a key that is never null."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_repeats: int = 3) -> DataFrame:
    """``key``, ``source_size`` and ``target`` of each source in ``sizes`` (key, source, size).

    Sources take the weights in turn, in the order of their names, null last.
    """
    whole = Window.partitionBy()
    place = Window.orderBy(F.col("source").asc_nulls_last())
    before = Window.orderBy("ratio", "key").rowsBetween(Window.unboundedPreceding, -1)
    sources = (sizes.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(place) - 1, F.lit(len(weights))) + 1))
               .withColumn("most", F.lit(most_repeats) * F.col("source_size"))
               .withColumn("ratio", F.col("most") / F.col("weight")))
    # Sources reach their limit in the order of ``ratio``; the level is the share per weight once those
    # that do are set aside.
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("most").over(before), F.lit(0))
    level = left / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    return (sources.withColumn("level", level)
            .withColumn("level", F.min(F.when(F.col("level") < F.col("ratio"), F.struct("ratio", "key", "level"))).over(whole)["level"])
            .select("key", "source_size",
                    F.least(F.col("most").cast("double"), F.coalesce(F.col("weight") * F.col("level"), F.col("most").cast("double"))).alias("target")))


def apportion(parties: DataFrame, group: list[str], party: str, votes: str, seats: str, name: str) -> DataFrame:
    """Add ``name``: each party's share of its group's ``seats`` by the Sainte-Lague method.

    The seats won by every quotient above a safe divisor are counted at once; the few left,
    at most as many as there are parties, go to the highest of the next quotients.
    """
    own = Window.partitionBy(*group)
    count, total = F.count(F.lit(1)).over(own), F.sum(votes).over(own)
    portion = F.when(F.col("_total") > 0, F.col(votes) / F.col("_total")).otherwise(F.lit(0.0))
    sure = F.floor(portion * (F.col(seats) - F.col("_count") / 2) + 0.5 - 1e-9)
    base = (parties.withColumns({"_count": count, "_total": total})
            .withColumn("_sure", F.greatest(F.lit(0), sure).cast("long"))
            .withColumn("_left", F.col(seats) - F.sum("_sure").over(own))
            .withColumn("_more", F.sequence(F.lit(1), F.ceil(portion * F.col("_count")).cast("int") + 2)))
    rank = Window.partitionBy(*group).orderBy(F.desc("_quotient"), party, "_next")
    columns = [c for c in parties.columns]
    return (base.withColumn("_next", F.explode("_more"))
            .withColumn("_quotient", F.col(votes) / (2 * (F.col("_sure") + F.col("_next")) - 1))
            .withColumn("_won", (F.row_number().over(rank) <= F.col("_left")) & (F.col("_quotient") > 0))
            .groupBy(*columns, "_sure").agg(F.count_if("_won").alias("_extra"))
            .select(*columns, (F.col("_sure") + F.col("_extra")).alias(name)))


def with_shards(rows: DataFrame, sizes: DataFrame, seed: int, rows_per_shard: int = 10_000) -> DataFrame:
    """``rows`` (with doc_id and key) and their ``shard``; a source has one for every ``rows_per_shard`` rows in ``sizes``.

    Only sources of several shards are looked up, so that table is small enough for every task.
    """
    several = sizes.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / rows_per_shard).alias("_shards")).where("_shards > 1")
    shard = F.pmod(F.xxhash64(F.col("doc_id"), F.lit(seed)), F.coalesce("_shards", F.lit(1)))
    return rows.join(F.broadcast(several), "key", "left").withColumn("shard", shard).drop("_shards")


def order_of(seed: int) -> Column:
    return F.xxhash64(F.col("doc_id"), F.lit(seed), F.lit("order"))


def mixing_plan(sizes: DataFrame, seed: int = 17, block_words: int = 10, rows_per_shard: int = 10_000,
                weights: tuple[int, ...] = (1, 2, 3), most_repeats: int = 3, whole_texts: bool = False) -> DataFrame:
    """What each shard of each source gives to the mix.

    ``sizes``: doc_id, key, source, size.  A shard gives ``repeats`` whole passes, then the documents
    whose order is below ``edge``, and ``part`` words of the one at the edge.  With ``whole_texts`` that
    is all of its words or none, so that the source comes as near to its target as whole texts allow.
    """
    runs = (with_shards(sizes, sizes, seed, rows_per_shard).withColumn("edge", order_of(seed))
            .groupBy("key", "shard", "edge").agg(F.sum("size").alias("size")))
    whole = Window.partitionBy()
    targets = (source_targets(sizes, weights, most_repeats)
               .withColumn("blocks", F.floor(F.sum("target").over(whole) / block_words + 0.5)).withColumn("all", F.lit(0)))
    sources = apportion(targets, ["all"], "key", "target", "blocks", "source_blocks")
    quotas = apportion(runs.groupBy("key", "shard").agg(F.sum("size").alias("shard_size"))
                       .join(sources.select("key", "source_size", "target", "source_blocks"), "key"),
                       ["key"], "shard", "shard_size", "source_blocks", "quota")
    words = F.least(F.col("quota") * block_words, most_repeats * F.col("shard_size"))
    quotas = quotas.select("key", "shard", "source_size", "target",
                           F.when(F.col("shard_size") > 0, F.floor(words / F.col("shard_size"))).otherwise(F.lit(0)).alias("repeats"),
                           F.when(F.col("shard_size") > 0, words % F.col("shard_size")).otherwise(F.lit(0)).alias("rest"))
    before = Window.partitionBy("key", "shard").orderBy("edge").rowsBetween(Window.unboundedPreceding, -1)
    edges = (runs.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0))).join(quotas, ["key", "shard"])
             .where("before <= rest")
             .groupBy("key", "shard", "source_size", "target", "repeats", "rest").agg(F.max(F.struct("before", "edge", "size")).alias("last"))
             .select("key", "shard", "source_size", "target", "repeats", F.col("last.edge").alias("edge"),
                     (F.col("rest") - F.col("last.before")).alias("part"), F.col("last.size").alias("edge_size")))
    if whole_texts:  # in the order of the shards, until the source has what the parts would add up to
        source = Window.partitionBy("key")
        open_size = F.when(F.col("part") > 0, F.col("edge_size")).otherwise(F.lit(0))
        earlier = F.coalesce(F.sum(open_size).over(source.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        nearer = (F.col("part") > 0) & (earlier + F.col("edge_size") / 2 <= F.sum("part").over(source))
        edges = edges.withColumn("part", F.when(nearer, F.col("edge_size")).otherwise(F.lit(0)))
    return edges.drop("edge_size")


def taken_words(seed: int = 17) -> Column:
    """Words that the mix takes from a document that stands beside its shard's plan."""
    order = order_of(seed)
    more = F.when(order < F.col("edge"), F.col("size")).when(order == F.col("edge"), F.least("part", "size")).otherwise(F.lit(0))
    return (F.col("repeats") * F.col("size") + more).cast("long")


def _sized(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", source_key(docs["source"]).alias("key"), docs["source"].cast("string").alias("source"),
                       word_count(docs["text"].cast("string")).alias("size"))


def mix_sizes(docs: DataFrame, seed: int = 17) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` of every row of ``docs``.

    Null texts have size 0; a null source is a source of its own.  Rows that share a doc_id are
    taken alike, so the result depends on the rows alone and not on their order.
    """
    sizes = stage(docs.sparkSession, _sized(docs), "mix-sizes")
    return (with_shards(sizes, sizes, seed).join(mixing_plan(sizes, seed), ["key", "shard"])
            .select("doc_id", "size", "source_size", "target", taken_words(seed).alias("taken")))


def mix_documents(docs: DataFrame, seed: int = 17, whole_texts: bool = False) -> DataFrame:
    """The mix itself: the columns of ``docs``, each row as often as the mix takes it.

    With ``whole_texts`` every text stays whole, and a source misses its target by up to half a document.
    Otherwise the document at a shard's edge also gives its first words, up to the quota.  Documents
    without words are left out, as the mix takes no words from them.
    """
    columns = docs.columns
    sizes = stage(docs.sparkSession, _sized(docs), "mix-sizes")
    plan = stage(docs.sparkSession, mixing_plan(sizes, seed, whole_texts=whole_texts), "mix-plan")
    plan = plan.select(*(F.col(c).alias(f"_mix_{c}") for c in plan.columns))
    text = F.col("_row.text").cast("string")
    rows = with_shards(docs.select(F.struct(*columns).alias("_row"), "doc_id", source_key(docs["source"]).alias("key"),
                                   word_count(docs["text"].cast("string")).alias("size")), sizes, seed)
    taken = (rows.join(plan, (F.col("key") == F.col("_mix_key")) & (F.col("shard") == F.col("_mix_shard")))
             .withColumnsRenamed({f"_mix_{c}": c for c in ("repeats", "edge", "part")})
             .where("size > 0").withColumn("taken", taken_words(seed)))
    copies = F.array_repeat(F.lit(None).cast("long"), F.floor(F.col("taken") / F.col("size")).cast("int"))
    rest = F.col("taken") % F.col("size")
    parts = F.concat(copies, F.when(rest > 0, F.array(rest)).otherwise(F.array().cast("array<long>")))
    cut = F.array_join(F.slice(F.regexp_extract_all(text, F.lit(_WORD_AND_SPACE), F.lit(0)), F.lit(1), F.col("_words").cast("int")), "")
    return (taken.select("_row", F.explode(parts).alias("_words"))
            .select(*(F.when(F.col("_words").isNull(), text).otherwise(cut).alias(c) if c == "text" else F.col(f"_row.`{c}`").alias(c)
                      for c in columns)))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document: doc_id, size, source_size, target, taken."""
    return mix_sizes(documents(spark, folder))
