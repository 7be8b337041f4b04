"""The same product at several retailers, found by the words of its brand and name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import host_of, words_of

# Products match when at least 4 of 5 of their distinct words are shared.
SHARED, OF = 4, 5


def titled(catalog: DataFrame) -> DataFrame:
    """Products with a retailer and words: sku, retailer, title (their distinct words, sorted), price and currency."""
    words = F.array_sort(F.array_distinct(words_of(F.lower(F.concat_ws(" ", "brand", "product_name")))))
    rows = catalog.select("sku", host_of(F.col("product_url")).alias("retailer"), words.alias("title"), "price_amount", "currency")
    return rows.filter(F.col("retailer").isNotNull() & (F.size("title") > 0))


def similar_titles(titles: DataFrame) -> DataFrame:
    """All pairs (title, other, similarity) of distinct titles that are alike enough, each title with itself included.

    Two sets of which 4/5 are shared have a word in common among the first few of
    each, whatever order all words are put in. With the rarest words first, titles
    meet only on words that few others have.
    """
    words = titles.select("title", F.explode("title").alias("word"))
    counts = words.groupBy("word").agg(F.count("*").alias("titles"))
    ordered = words.join(counts, "word").groupBy("title").agg(F.array_sort(F.collect_list(F.struct("titles", "word"))).alias("words"))
    size = F.size("title")
    first = size - F.floor((size * SHARED + OF - 1) / OF) + 1
    keys = ordered.select("title", size.alias("size"), F.explode(F.slice("words", 1, first.cast("int"))["word"]).alias("word"))
    other = keys.select(F.col("title").alias("other"), F.col("size").alias("other_size"), "word")
    near = (F.col("size") * OF >= F.col("other_size") * SHARED) & (F.col("other_size") * OF >= F.col("size") * SHARED)
    pairs = keys.join(other, "word").filter(near)
    shared = F.size(F.array_intersect("title", "other"))
    union = F.col("size") + F.col("other_size") - shared
    alike = pairs.withColumns({"_shared": shared, "_union": union}).filter(F.col("_shared") * OF >= F.col("_union") * SHARED)
    return alike.select("title", "other", (F.col("_shared") / F.col("_union")).alias("similarity")).distinct()


def match_products(catalog: DataFrame) -> DataFrame:
    """For each product and other retailer, that retailer's most similar product; ties go to the first SKU.

    Products of one retailer with equal words are compared once, by their first SKU.
    """
    products = titled(catalog)
    pairs = similar_titles(products.select("title").distinct())
    offer = F.struct("sku", "price_amount", "currency")
    offers = products.groupBy(F.col("title").alias("other"), F.col("retailer").alias("other_retailer")).agg(F.min_by(offer, "sku").alias("offer"))
    best = pairs.join(offers, "other").groupBy("title", "other_retailer").agg(
        F.min_by(F.struct("similarity", "offer"), F.struct(-F.col("similarity"), "offer.sku")).alias("match")
    )
    return products.join(best, "title").filter(F.col("retailer") != F.col("other_retailer")).select(
        "sku", "retailer", "other_retailer", F.col("match.offer.sku").alias("other_sku"), "match.similarity", "price_amount", "currency",
        F.col("match.offer.price_amount").alias("other_price_amount"), F.col("match.offer.currency").alias("other_currency"),
    )
