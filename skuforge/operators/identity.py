"""Products that are held under several SKUs, found by the URLs and retailer ids that their rows share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def link_skus(rows: DataFrame) -> DataFrame:
    """One common identity per product: sku, product_sku (the first of its SKUs), skus (how many it has).

    Rows link their SKU with a product URL and with a retailer's product id; SKUs with such a
    mark in common, directly or through others, are one product. Nulls and empty texts
    link nothing. In each pass every SKU takes the first name that any SKU with a common mark
    goes by, and then the name that this one has taken itself, until no name changes.
    """
    marks = F.array(
        F.when(F.col("product_url") != "", F.struct(F.lit("url").alias("kind"), F.lit("").alias("site"), F.col("product_url").alias("id"))),
        F.when((F.col("source_site") != "") & (F.col("source_product_id") != ""), F.struct(F.lit("id").alias("kind"), F.col("source_site").alias("site"), F.col("source_product_id").alias("id"))),
    )
    skus = materialize(rows.select("sku", F.explode(marks).alias("mark")).distinct())
    held = skus.filter(F.col("mark").isNotNull())
    shared = held.groupBy("mark").agg(F.min("sku").alias("a"), F.max("sku").alias("b")).filter("a <> b").select("mark")
    links = materialize(held.join(shared, "mark", "left_semi"))
    names = links.select("sku", F.col("sku").alias("name")).distinct()
    while True:
        named = links.join(names, "sku")
        first = named.groupBy("mark").agg(F.min("name").alias("first"))
        taken = named.join(first, "mark").groupBy("sku").agg(F.min("first").alias("name"), F.min("name").alias("before"))
        onward = taken.select(F.col("sku").alias("name"), F.col("name").alias("next"))
        names = materialize(taken.join(onward, "name").select("sku", F.col("next").alias("name"), "before"))
        if names.filter("name <> before").isEmpty():
            break
        names = names.drop("before")
    products = skus.select("sku").distinct().join(names, "sku", "left").select("sku", F.coalesce("name", "sku").alias("product_sku"))
    sizes = products.groupBy("product_sku").agg(F.count("*").alias("skus"))
    return products.join(sizes, "product_sku").select("sku", "product_sku", "skus")
