"""Market-basket operators: co-purchase pairs, frequent item sets and
connected components of the bought-together graph.

Baskets are ``(basket, item)`` rows.  Pair counting prunes items that cannot
reach the threshold before the self-join (a pair is never more frequent than
either item), so pairs are only formed among frequent items of a basket.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loom.session import checkpoint_root, fresh_work_dir
from loom.sources.sinks import write_staged_table


def frequent_items(items: DataFrame, basket: str, item: str, min_baskets: int) -> DataFrame:
    """Items present in at least ``min_baskets`` baskets, with their count."""
    return items.groupBy(item).agg(F.count(F.lit(1)).alias("n_baskets")) \
        .where(F.col("n_baskets") >= min_baskets)


def pair_counts(items: DataFrame, basket: str = "sales_order_id", item: str = "product_id",
                min_baskets: int = 1) -> DataFrame:
    """``(item_a, item_b, n)`` for every unordered pair of distinct items that
    share at least ``min_baskets`` baskets (``item_a < item_b``).  ``items`` must
    hold each (basket, item) once."""
    keep = frequent_items(items, basket, item, min_baskets).select(item)
    pruned = items.join(keep, item, "left_semi")
    a = pruned.select(F.col(basket), F.col(item).alias("item_a"))
    b = pruned.select(F.col(basket), F.col(item).alias("item_b"))
    pairs = a.join(b, basket).where(F.col("item_a") < F.col("item_b"))
    return pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("n")) \
        .where(F.col("n") >= min_baskets)


def frequent_itemsets(items: DataFrame, basket: str, item: str, min_support: float,
                      max_size: int) -> DataFrame:
    """Item sets of 1 to ``max_size`` items contained in at least
    ``min_support`` of the baskets: ``(items, n_orders, support)`` with
    ``items`` ascending.  ``items`` must hold each (basket, item) once; a null
    item is in no set, but its basket counts.

    Sets grow by one item a level.  Two frequent sets of a basket that differ
    in their last item alone make a longer one, so a basket only ever holds
    sets whose parts are frequent, and none above ``max_size`` is formed."""
    work = fresh_work_dir(items.sparkSession, "frequent-sets")
    n_baskets = items.select(basket).distinct().count()
    held = items.where(F.col(item).isNotNull()) \
        .select(F.col(basket).alias("basket"), F.array(F.col(item).cast("bigint")).alias("items"))
    levels = []
    for size in range(1, max_size + 1):
        if size < max_size:  # read again for the next level
            held = write_staged_table(held, f"{work}/held-{size}")
        counts = held.groupBy("items").agg(F.count(F.lit(1)).alias("n_orders"))
        frequent = write_staged_table(counts.where(F.col("n_orders") >= min_support * n_baskets), f"{work}/sets-{size}")
        levels.append(frequent)
        if frequent.isEmpty():
            break
        known = held.join(frequent, "items", "left_semi") \
            .select("basket", F.slice("items", 1, size - 1).alias("stem"), F.element_at("items", -1).alias("last"))
        one, other = known.alias("one"), known.alias("other")
        held = one.join(other, F.col("one.basket").eqNullSafe(F.col("other.basket"))
                        & (F.col("one.stem") == F.col("other.stem")) & (F.col("one.last") < F.col("other.last"))) \
            .select("one.basket", F.concat("one.stem", F.array("one.last", "other.last")).alias("items"))
    return reduce(DataFrame.unionByName, levels) \
        .select("items", "n_orders", (F.col("n_orders") / F.lit(float(n_baskets))).alias("support"))


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the least id of the node's
    closed neighbourhood."""
    return edges.join(nodes.select(F.col("vertex").alias("v"), "component"), "v").select("u", F.col("component").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    return edges.join(least, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"),
                                         F.col("m").alias("v")).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(vertex, component)`` where ``component`` is the least vertex id of the
    vertex's connected component.

    Alternates the large-star and small-star steps (Kiveris et al., 2014) until
    every vertex is linked to its component's least id and to nothing else.
    Rounds grow with the logarithm of the component size, not with its diameter.
    Each round's edges and vertices are checkpointed to the shared checkpoint
    folder, so plans stay short and lost executors recompute at most one round."""
    checkpoint_root(edges.sparkSession)
    # Edges lead from the larger id ``u`` to the smaller one ``v``.
    current = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).where(F.col("u") != F.col("v"))
    current = current.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    while True:
        both = F.array(*[F.struct(F.col(a).alias("vertex"), F.col(b).alias("other")) for a, b in ("uv", "vu")])
        nodes = current.select(F.inline(both)).groupBy("vertex").agg(
            F.least("vertex", F.min("other")).alias("component"),
            F.count_if(F.col("other") < F.col("vertex")).alias("smaller"),
            F.count_if(F.col("other") > F.col("vertex")).alias("larger")).checkpoint()
        if nodes.where("smaller > 1 or smaller = 1 and larger > 0").isEmpty():
            return nodes.select("vertex", "component")
        current = _small_star(_large_star(current, nodes)).checkpoint()
