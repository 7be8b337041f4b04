"""Order-dependent results over keys of any size.

A window over one key, or over a whole table, runs in a single task. These functions
split the order into ranges, work on all ranges at once and carry what each range
adds on to the next.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

# Orders that one task sees of a key at most.
RANGE = 1 << 20


def numbered(rows: DataFrame, order: Sequence[Column | str], name: str = "rank") -> DataFrame:
    """Rows with their place from 1 in the order of the whole table; ``order`` must leave no ties.

    Ranges of the order are sorted side by side; only the number of rows in each
    range passes through the driver.
    """
    within = (1 << 33) - 1  # the id counts rows of a partition in its lower 33 bits
    placed = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id()))
    sizes = sorted(placed.groupBy(F.shiftright("_place", 33).alias("range")).count().collect())
    before = list(zip((s["range"] for s in sizes), accumulate((s["count"] for s in sizes), initial=0)))
    offsets = rows.sparkSession.createDataFrame(before, "_range bigint, _before bigint")
    joined = placed.withColumn("_range", F.shiftright("_place", 33)).join(F.broadcast(offsets), "_range")
    return joined.withColumn(name, F.col("_before") + F.col("_place").bitwiseAND(F.lit(within)) + 1).drop("_place", "_range", "_before")


def _running(rows: DataFrame, key: str, values: dict[str, Column], aggregate, combine, order: str, size: int) -> DataFrame:
    ranged = rows.withColumn("_range", F.floor(F.col(order) / size))
    upto = Window.partitionBy(key, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(key, "_range").agg(*[aggregate(c).alias(n) for n, c in values.items()])
    carried = totals.select(key, "_range", *[aggregate(n).over(before).alias(f"_before_{n}") for n in values])
    within = ranged.select("*", *[aggregate(c).over(upto).alias(f"_now_{n}") for n, c in values.items()])
    joined = within.join(carried, [key, "_range"])
    return joined.withColumns({n: combine(F.col(f"_before_{n}"), F.col(f"_now_{n}")) for n in values}).drop("_range", *[f"_{at}_{n}" for n in values for at in ("before", "now")])


def running_sums(rows: DataFrame, key: str, sums: dict[str, Column], order: str = "seq", size: int = RANGE) -> DataFrame:
    """Add the sums of each key over its rows up to and including this one, by a whole-number order.

    A range holds ``size`` consecutive orders, so a key with most of the rows is
    spread over many tasks.
    """
    return _running(rows, key, sums, F.sum, lambda before, now: F.coalesce(before, F.lit(0)) + now, order, size)


def running_max(rows: DataFrame, key: str, values: dict[str, Column], order: str = "seq", size: int = RANGE) -> DataFrame:
    """Add the greatest values of each key so far, this row included; see ``running_sums``."""
    return _running(rows, key, values, F.max, F.greatest, order, size)


def previous(rows: DataFrame, key: str, value: str, name: str, order: str = "seq", size: int = RANGE) -> DataFrame:
    """Add ``value`` of the key's row before this one, null for its first; ``value`` is never null itself."""
    ranged = rows.withColumn("_range", F.floor(F.col(order) / size))
    last = ranged.groupBy(key, "_range").agg(F.max_by(value, order).alias("_last"))
    carried = last.select(key, "_range", F.lag("_last").over(Window.partitionBy(key).orderBy("_range")).alias("_carried"))
    within = ranged.withColumn(name, F.lag(value).over(Window.partitionBy(key, "_range").orderBy(order)))
    return within.join(carried, [key, "_range"]).withColumn(name, F.coalesce(name, "_carried")).drop("_range", "_carried")
