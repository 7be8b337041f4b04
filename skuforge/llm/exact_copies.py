"""Exact copies of texts, found by comparing recipes of content-defined chunks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skuforge.llm.storage import read, saved

# A chunk ends behind the first word break before one of these letters that lies 1,024 or more
# characters in, or after 8,192 characters. The place depends on the text around it only, so
# texts that differ early on still share their later chunks.
CHUNK = r"(?s).{1024,8191}?(?=[ \n][abcdeABCDE]|\z)|(?s).{1,8192}"


def _address(chunk: Column) -> Column:
    return F.struct(F.xxhash64(chunk).alias("hash"), F.length(chunk).alias("size"))


def recipes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, recipe): the ordered identifiers of each text's chunks; equal exactly for equal texts.

    An identifier is the chunk's hash and size, and a variant number. Every
    different chunk crosses the network once, to verify that it is alone at its hash
    and size; chunks that are not get numbers by their order. Null counts as the
    empty text, whose recipe is empty.
    """
    chunked = docs.select(F.col(id_col).alias("id"), F.regexp_extract_all(F.coalesce(text_col, F.lit("")), F.lit(CHUNK), F.lit(0)).alias("chunks"))
    stored = chunked.select(F.explode("chunks").alias("chunk")).distinct().select(_address(F.col("chunk")).alias("address"), "chunk")
    shared = stored.groupBy("address").agg(F.min("chunk").alias("least"), F.max("chunk").alias("most")).where("least <> most").select("address")
    shared = saved(shared, "chunk-collisions")
    plain = chunked.select("id", F.transform("chunks", lambda c: F.struct(F.xxhash64(c).alias("hash"), F.length(c).alias("size"), F.lit(0).alias("variant"))).alias("recipe"))
    if shared.isEmpty():
        return plain
    numbered = stored.join(shared, "address").select("chunk", F.dense_rank().over(Window.partitionBy("address").orderBy("chunk")).alias("variant"))
    parts = chunked.select("id", F.monotonically_increasing_id().alias("row"), F.posexplode_outer("chunks").alias("at", "chunk")).join(numbered, "chunk", "left")
    part = F.struct("at", F.struct(F.xxhash64("chunk").alias("hash"), F.length("chunk").alias("size"), F.coalesce("variant", F.lit(0)).alias("variant")).alias("part"))
    ordered = parts.groupBy("row", "id").agg(F.array_sort(F.collect_list(F.when(F.col("chunk").isNotNull(), part))).alias("parts"))
    return ordered.select("id", F.transform("parts", lambda p: p["part"]).alias("recipe"))


def exact_copies(docs: DataFrame) -> DataFrame:
    """One row per document: which document of its group of equal texts stays.

    Texts are equal when they are identical, without any normalisation; null counts
    as empty. The largest doc_id of a group stays. Columns: doc_id, keep_id,
    group_size, kept, text_sha256. Rows repeated with the same doc_id and text are
    one document in the result and count as often as they occur in group_size. A
    null doc_id stays only if its whole group has none.
    """
    listed = recipes(docs.select(F.struct("doc_id", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("text_sha256")).alias("id"), "text"), "id")
    rows = saved(listed.groupBy("id", "recipe").agg(F.count("*").alias("times")), "recipes")
    groups = rows.groupBy("recipe").agg(F.max("id.doc_id").alias("keep_id"), F.sum("times").alias("group_size"))
    return rows.join(groups, "recipe").select("id.doc_id", "keep_id", "group_size", F.col("id.doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "id.text_sha256")


def without_exact_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, one row each, with the columns they came with."""
    dropped = exact_copies(docs).where("not kept").select("doc_id", "text_sha256")
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("text_sha256"))
    once = rows.dropDuplicates(["doc_id", "text_sha256"])
    return once.join(dropped, ["doc_id", "text_sha256"], "left_anti").select("row.*")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all ``documents``."""
    return exact_copies(read(spark, data_dir, "documents"))
