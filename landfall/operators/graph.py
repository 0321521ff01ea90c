"""Graph jobs over item-to-item links, as rounds of joins with the lineage cut each round.

* :func:`resolve_pointers` follows one pointer per node (replenish-as links) to
  its end by pointer doubling: every round each unfinished node jumps as far as
  the node it points to has already jumped, so chains of length L finish in
  about log2(L) rounds, never one join per hop.
* :func:`connected_components` groups undirected links into components with the
  alternating large-star / small-star rounds of Kiveris et al. (2014).

Each round's state is written as a table below the shared checkpoint folder and
read back, so the plan never grows with the number of rounds and a lost executor
recomputes at most one round.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.session import stage


def _cut(df: DataFrame) -> DataFrame:
    return stage(df.sparkSession, df, "graph-round")


def _rounds(n: int) -> int:
    return max(1, math.ceil(math.log2(n + 1)) + 1)


def _jump(state: DataFrame, rounds: int, carry_min: bool = False) -> DataFrame:
    """Pointer doubling over ``state(node, cur, dist, done[, low])``.

    A node is done when ``cur`` has no pointer of its own.  Each round every
    unfinished node takes over the jump of ``cur``; with ``carry_min`` the least
    node seen on the way is kept in ``low``.

    Without ``carry_min`` the rounds stop early: after round k every unfinished
    node that can finish is at most (unfinished nodes + 2^k) pointers from its
    end, so once 2^k reaches the number of unfinished nodes one more round
    finishes all of them, and the rest lie on or lead into loops.
    """
    last = None
    for k in range(rounds):
        if not carry_min:
            if last is not None and k > last:
                break
            unfinished = state.where(~F.col("done")).count()
            if unfinished == 0:
                break
            if last is None and 2 ** k >= unfinished:
                last = k
        other = state.select(F.col("node").alias("o_node"), F.col("cur").alias("o_cur"),
                             F.col("dist").alias("o_dist"), F.col("done").alias("o_done"),
                             *([F.col("low").alias("o_low")] if carry_min else []))
        joined = state.join(other, F.col("cur") == F.col("o_node"), "left")
        moving = ~F.col("done") & F.col("o_node").isNotNull()
        cols = [F.col("node"),
                F.when(moving, F.col("o_cur")).otherwise(F.col("cur")).alias("cur"),
                F.when(moving, F.col("dist") + F.col("o_dist")).otherwise(F.col("dist")).alias("dist"),
                F.when(moving, F.col("o_done")).otherwise(F.col("done")).alias("done")]
        if carry_min:
            cols.append(F.when(moving, F.least("low", "o_low")).otherwise(F.col("low")).alias("low"))
        state = _cut(joined.select(*cols))
    return state


def resolve_pointers(nodes: DataFrame, pointers: DataFrame) -> DataFrame:
    """Follow pointers to where they end.

    ``nodes(node)`` are the known nodes; ``pointers(node, target)`` one pointer
    per pointing node.  Returns one row per pointing node: ``final`` (the end),
    ``hops`` and ``outcome``:

    * ``resolved`` - reached a known node without a pointer (``final`` that node);
    * ``dangling`` - reached an unknown target (``final`` that target);
    * ``cycle``    - reached a node already visited (``final`` null); ``hops``
      counts the pointers followed up to the first revisit, which is the number
      of distinct nodes on the way (tail plus loop).
    """
    known = nodes.select("node").distinct()
    ptr = _cut(pointers.select("node", "target").join(known, "node", "left_semi"))
    rounds = _rounds(ptr.count())
    pointing = ptr.select(F.col("node").alias("p"))

    start = (ptr.join(pointing, F.col("target") == F.col("p"), "left")
             .select("node", F.col("target").alias("cur"), F.lit(1).cast("long").alias("dist"),
                     F.col("p").isNull().alias("done")))
    jumped = _jump(_cut(start), rounds)
    ends = (jumped.where("done")
            .join(known.select(F.col("node").alias("k")), F.col("cur") == F.col("k"), "left")
            .select("node", F.col("cur").alias("final"), F.col("dist").alias("hops"),
                    F.when(F.col("k").isNotNull(), F.lit("resolved")).otherwise(F.lit("dangling")).alias("outcome")))

    # Nodes that never reach an end lead into a loop; after `rounds` jumps of
    # 2^k each, `cur` lies on that loop, and every loop node is someone's `cur`.
    bound = jumped.where(~F.col("done")).select("node", "cur")
    loop_nodes = _cut(bound.select(F.col("cur").alias("node")).distinct())
    loop_ptr = ptr.join(loop_nodes, "node", "left_semi")
    loop_state = _cut(loop_ptr.select("node", F.col("target").alias("cur"), F.lit(1).cast("long").alias("dist"),
                                      F.lit(False).alias("done"), F.least("node", "target").alias("low")))
    # A loop is no longer than the number of loop nodes, which bounds the rounds.
    loop_id = _jump(loop_state, _rounds(loop_state.count()), carry_min=True).select("node", F.col("low").alias("loop"))
    loop_len = loop_id.groupBy("loop").agg(F.count(F.lit(1)).alias("loop_len"))
    on_loop = loop_id.join(loop_len, "loop").select("node", "loop", "loop_len")

    # Tail length of the other loop-bound nodes: distance to the first loop node.
    tail_ptr = ptr.join(bound.select("node"), "node", "left_semi").join(loop_nodes, "node", "left_anti")
    tail_start = (tail_ptr.join(loop_nodes.select(F.col("node").alias("z")), F.col("target") == F.col("z"), "left")
                  .select("node", F.col("target").alias("cur"), F.lit(1).cast("long").alias("dist"),
                          F.col("z").isNotNull().alias("done")))
    tails = (_jump(_cut(tail_start), rounds)
             .join(on_loop.select(F.col("node").alias("entry"), "loop_len"), F.col("cur") == F.col("entry"))
             .select("node", (F.col("dist") + F.col("loop_len")).alias("hops")))
    loops = on_loop.select("node", F.col("loop_len").alias("hops")).unionByName(tails)
    return ends.unionByName(loops.select("node", F.lit(None).cast("string").alias("final"), "hops",
                                         F.lit("cycle").alias("outcome")))


def _large_star(edges: DataFrame) -> DataFrame:
    sym = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    low = sym.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return (sym.join(low, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    low = oriented.groupBy("u").agg(F.min("v").alias("m"))
    spokes = oriented.join(low, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("a"), F.col("m").alias("b"))
    return spokes.unionByName(low.select(F.col("u").alias("a"), F.col("m").alias("b"))).distinct()


def _normalized(edges: DataFrame) -> DataFrame:
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Components of an undirected graph given as ``edges(a, b)``.

    Returns ``node, component`` (the least node of its component) for every node
    that has an edge.  Rounds repeat until a round changes no edge, which one count and one
    checksum over the edges tell.
    """
    current = _cut(_normalized(edges.where(F.col("a") != F.col("b"))))
    before = _checksum(current)
    for _ in range(max_rounds):
        current = _cut(_normalized(_small_star(_large_star(current))))
        after = _checksum(current)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError("connected components did not converge")
    members = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    centers = current.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return members.unionByName(centers).groupBy("node").agg(F.min("component").alias("component"))
