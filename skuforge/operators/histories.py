"""What the version history of products shows: values that were lost, and how prices moved."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import host_of, plain_decimal
from ..sources.tables import CATALOG_FIELDS
from .catalog import INSERTED, UPDATED

# Fields that a product keeps once it has them.
LASTING = ("brand", "product_name", "price_amount", "currency", "availability_status", "ingredients_list", "image_url")


def product_versions(labelled: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every version of every SKU with its catalog fields, but for the payload, ``valid_from`` and ``place``.

    ``place`` orders the versions of a SKU: its stored row, then its inserted and updated
    captures by ``seq``.
    """
    fields = [c for c in CATALOG_FIELDS if c != "raw_payload"]
    place = lambda captured, seq: F.struct(F.lit(captured).alias("captured"), seq.cast("bigint").alias("seq")).alias("place")
    stored = catalog.select(*fields, F.col("last_scraped_at").alias("valid_from"), place(False, F.lit(None)))
    changes = labelled.filter(F.col("action").isin(INSERTED, UPDATED))
    return stored.unionByName(changes.select(*fields, F.col("fetched_at").cast("timestamp_ntz").alias("valid_from"), place(True, F.col("seq"))))


def lost_fields(versions: DataFrame) -> DataFrame:
    """Fields that are null in a SKU's current version but were not always: the last value, and when it was lost.

    The last value of each field and the current version are aggregates per SKU; only SKUs that
    lost something are joined with their versions again, for the one that came next.
    """
    text = lambda field: plain_decimal(F.col(field)) if field == "price_amount" else F.col(field)
    last = [F.max(F.when(F.col(f).isNotNull(), F.struct("place", text(f).alias("value")))).alias(f"last_{f}") for f in LASTING]
    per_sku = versions.groupBy("sku").agg(F.max("place").alias("current"), *last)
    fields = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"last_{f}").alias("last")) for f in LASTING]))
    lost = per_sku.select("sku", "current", fields.alias("lost")).filter(F.col("lost.last.place") < F.col("current"))
    later = lost.select("sku", "lost.field", "lost.last").join(versions.select("sku", "place", "valid_from"), "sku").filter(F.col("place") > F.col("last.place"))
    first = later.groupBy("sku", "field").agg(F.min(F.struct("place", "valid_from")).alias("next"), F.first("last.value").alias("last_value"))
    return first.select("sku", "field", "last_value", F.col("next.place.seq").alias("lost_seq"), F.col("next.valid_from").alias("lost_at"))


def price_index(versions: DataFrame, captures: DataFrame) -> DataFrame:
    """A chained price index per retailer and day of the captures: retailer, day, products, price_index.

    Each day moves the index by the geometric mean of the price ratios of all products
    that had a price at this retailer, in the same currency, on the day before too. A
    product counts by its days of change only: between them it enters as a running number
    of unchanged prices, so the work grows with the versions, not with products times days.
    """
    price = F.col("price_amount")
    priced = versions.withColumn("retailer", host_of(F.col("product_url"))).filter((price > 0) & (price < float("inf")) & F.col("retailer").isNotNull())
    bound = lambda of: captures.agg(of("fetched_at").cast("date")).scalar()
    day = F.col("valid_from").cast("date")
    closing = F.max_by(F.struct("retailer", "currency", F.log("price_amount").alias("log")), F.struct("valid_from", "place")).alias("now")
    # A version of before the first day holds from the first day on.
    daily = priced.filter(day <= bound(F.max)).groupBy("sku", F.greatest(day, bound(F.min)).alias("day")).agg(closing)
    by_day = Window.partitionBy("sku").orderBy("day")
    daily = daily.withColumns({"before": F.lag("now").over(by_day), "until": F.lead("day").over(by_day)})
    comparable = (F.col("now.retailer") == F.col("before.retailer")) & F.col("now.currency").eqNullSafe(F.col("before.currency"))
    step = lambda day, products, move=F.lit(0.0): F.struct(day.alias("day"), F.lit(products).alias("more"), move.alias("move"))
    next_day = F.date_add("day", 1)
    steps = F.array(
        step(next_day, 1), step(F.col("until"), -1),
        F.when(comparable, step(F.col("day"), 1, F.col("now.log") - F.col("before.log"))), F.when(comparable, step(next_day, -1)),
    )
    steps = daily.select(F.col("now.retailer").alias("retailer"), F.explode(steps).alias("step")).groupBy("retailer", "step.day").agg(F.sum("step.more").alias("more"), F.sum("step.move").alias("move"))
    days = priced.select("retailer").distinct().select("retailer", F.explode(F.sequence(bound(F.min), bound(F.max))).alias("day"))
    so_far = Window.partitionBy("retailer").orderBy("day")
    counted = days.join(steps, ["retailer", "day"], "left").withColumn("products", F.coalesce(F.sum("more").over(so_far), F.lit(0)).cast("bigint"))
    moves = F.sum(F.when(F.col("products") > 0, F.coalesce("move", F.lit(0.0)) / F.col("products")).otherwise(0.0)).over(so_far)
    return counted.select("retailer", "day", "products", (100 * F.exp(moves)).alias("price_index"))
