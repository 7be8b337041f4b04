"""Links between similar items that share a bucket, without comparing all pairs of a bucket."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skuforge.llm.components import components
from skuforge.llm.storage import discard, saved

SMALL = 4
GROWTH = 16
BLOCK_ITEMS, BLOCK_BYTES = 1024, 16 << 20
_SPAN = 1 << 30


def tiles(members: DataFrame) -> DataFrame:
    """Cut buckets into pairs of blocks, so that items of different components meet in a bounded group.

    ``members`` has rows (bucket, node, component, bytes). Blocks hold about 1,024 items and
    16 MB; a bucket that fits in one is a single tile, with one row for each item. The items of a
    larger bucket's largest component need not meet each other: their blocks are only paired
    with those of the other items. Adds the pair of blocks, ``tile``, and whether the item is of
    its second block, ``second`` (null: the tile is one block with itself).
    """
    by_component = members.groupBy("bucket", "component").agg(F.count("*").alias("items"), F.sum("bytes").alias("bytes"))
    blocks = lambda items, size: F.ceil(F.greatest(items / BLOCK_ITEMS, size / BLOCK_BYTES)).cast("int")
    main = by_component.groupBy("bucket").agg(
        F.max_by("component", F.struct("items", "component")).alias("main"), F.sum("items").alias("items"), F.sum("bytes").alias("all_bytes"),
        F.max(F.struct("items", "component", "bytes")).alias("most"),
    )
    main = main.select("bucket", "main", blocks(F.col("most.items"), F.col("most.bytes")).alias("mains"), F.greatest(blocks(F.col("items") - F.col("most.items"), F.col("all_bytes") - F.col("most.bytes")), F.lit(1)).alias("others"), (blocks(F.col("items"), F.col("all_bytes")) <= 1).alias("fits"))
    rows = members.join(main, "bucket").withColumn("is_main", (F.col("component") == F.col("main")) & ~F.col("fits"))
    rows = rows.withColumn("mains", F.when(F.col("fits"), 0).otherwise(F.col("mains")))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("node", F.lit(5)), F.when(F.col("is_main"), F.col("mains")).otherwise(F.col("others"))).cast("int"))
    met = F.expr(
        """if(is_main,
            transform(sequence(0, others - 1), o -> struct(struct(o as a, others + block as b) as tile, true as second)),
            concat(
                transform(sequence(0, others - 1), o -> struct(struct(least(o, block) as a, greatest(o, block) as b) as tile, if(o = block, null, o < block) as second)),
                transform(slice(sequence(0, mains), 1, mains), m -> struct(struct(block as a, others + m as b) as tile, false as second))))"""
    )
    return rows.select("bucket", "node", "component", F.explode(met).alias("met")).select("bucket", "met.tile", "met.second", "node", "component")


def link_buckets(members: DataFrame, verify: Callable[[DataFrame], DataFrame], finish: Callable[[DataFrame], DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
    """Verified links among items, and the components that they form.

    ``members`` has rows (bucket, node); ``verify`` takes pairs (u, v), u < v, and
    returns those that are similar, with any further columns.

    Buckets of up to four items compare all pairs. In a larger one every item meets
    one pivot at first: the item whose own buckets are the fullest, which is close to
    most others. Only where items are then still in different components do sixteen
    times as many pivots follow, up to all items, and meet the items outside of their
    own component. So a bucket of copies costs one pair for each item, and no link
    that could join two components is left out. Where ``finish`` is given, it takes the
    place of further pivots: from rows (bucket, node, component) it returns links that join
    all items of a bucket that similar items connect.
    """
    plain = saved(members.select("bucket", "node").where("bucket is not null and node is not null").distinct(), "members")
    sizes = plain.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = plain.join(sizes, "bucket")
    fullness = members.groupBy("node").agg(F.sum("size").alias("fullness"))
    full = saved(members.join(fullness, "node"), "members")
    discard(plain)
    first = full.groupBy("bucket").agg(F.max(F.struct("fullness", "node")).alias("first"))
    members = saved(full.join(first, "bucket").select("bucket", "node", "size", (F.col("first.node") == F.col("node")).alias("is_first")), "members")
    discard(full)

    def is_pivot(pivots: int) -> Column:
        drawn = F.pmod(F.xxhash64("node", F.lit(7)), F.lit(_SPAN)) * F.col("size") < float(pivots) * _SPAN
        return F.col("is_first") | (F.col("size") <= SMALL) | (drawn if pivots > 1 else F.lit(False))

    def joined(groups: DataFrame | None, found: DataFrame) -> DataFrame:
        """The components after further links; those known so far take the place of the links that made them."""
        if groups is None:
            return saved(components(found), "components")
        grown = saved(components(found.select("u", "v").union(groups.select("node", "component"))), "components")
        discard(groups)
        return grown

    open_members, before = members.withColumn("component", F.col("node")), None
    pivots, links, groups = 1, None, None
    while True:
        # Pivots of earlier rounds have met all items of their buckets.
        fresh = open_members.where(~is_pivot(pivots // GROWTH)) if pivots > 1 else open_members
        chosen = fresh.where(is_pivot(pivots)).select("bucket", F.col("node").alias("pivot"), F.col("component").alias("pivot_component"))
        pairs = fresh.join(chosen, "bucket").where("component <> pivot_component").select(F.least("node", "pivot").alias("u"), F.greatest("node", "pivot").alias("v")).distinct()
        found = saved(verify(pairs), "links")
        links = found if links is None else links.union(found)
        groups = joined(groups, found)
        # A bucket is done when all its items were pivots, or are in one component.
        rest = members.where(F.col("size") > max(SMALL, pivots if pivots > 1 else 0))
        named = rest.join(groups.select("node", F.col("component").alias("joined")), "node", "left").withColumn("component", F.coalesce("joined", "node")).drop("joined")
        undone = named.groupBy("bucket").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a <> b").select("bucket")
        open_members = saved(named.join(undone, "bucket"), "members")
        if before is not None:
            discard(before)
        before = open_members
        done = open_members.isEmpty()
        if finish and not done:
            found = saved(finish(open_members.select("bucket", "node", "component")), "links")
            links, groups, done = links.union(found), joined(groups, found), True
        if done:
            discard(open_members)
            discard(members)
            return links, groups
        pivots *= GROWTH
