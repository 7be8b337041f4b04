"""Declared schemas of the crawl tables and readers that apply them.

Inputs are read with an explicit schema so a changed file never changes a job's
types silently, and so streaming readers can use the same definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

API_RESPONSES = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("namespace", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("proxy_id", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])

CATALOG_FIELDS = [
    "sku", "product_url", "brand", "product_name", "price_amount", "currency",
    "availability_status", "ingredients_list", "image_url", "source_site",
    "source_product_id", "raw_payload",
]

PRODUCT_CATALOG = T.StructType([
    T.StructField("sku", T.StringType(), False),
    T.StructField("product_url", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("price_amount", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("availability_status", T.StringType()),
    T.StructField("ingredients_list", T.StringType()),
    T.StructField("image_url", T.StringType()),
    T.StructField("source_site", T.StringType()),
    T.StructField("source_product_id", T.StringType()),
    T.StructField("raw_payload", T.StringType()),
    T.StructField("first_scraped_at", T.TimestampNTZType()),
    T.StructField("last_scraped_at", T.TimestampNTZType()),
    T.StructField("version_hash", T.StringType()),
])

SITEMAP_DOCS = T.StructType([
    T.StructField("sitemap_url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("xml", T.StringType()),
])

FRONTIER_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("namespace", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("event", T.StringType()),
])

ATTEMPT_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("namespace", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("url", T.StringType()),
    T.StructField("proxy_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("reason", T.StringType()),
])

REQUEST_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("page_url", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("headers", T.MapType(T.StringType(), T.StringType())),
])

RUN_CONFIGS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("namespace_name", T.StringType()),
    T.StructField("site", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("target_successes", T.IntegerType()),
    T.StructField("max_attempts", T.IntegerType()),
    T.StructField("checkpoint_every", T.IntegerType()),
    T.StructField("seed_enabled", T.BooleanType()),
    T.StructField("seed_only_if_empty", T.BooleanType()),
    T.StructField("app_version", T.StringType()),
])

PROXY_POOL = T.StructType([
    T.StructField("proxy_id", T.StringType()),
    T.StructField("proxy_url", T.StringType()),
    T.StructField("pool_rank", T.IntegerType()),
    T.StructField("added_at", T.TimestampType()),
])

SCHEMAS = {
    "api_responses": API_RESPONSES,
    "product_catalog": PRODUCT_CATALOG,
    "sitemap_docs": SITEMAP_DOCS,
    "frontier_log": FRONTIER_LOG,
    "attempt_log": ATTEMPT_LOG,
    "request_log": REQUEST_LOG,
    "run_configs": RUN_CONFIGS,
    "proxy_pool": PROXY_POOL,
}

# Append-only logs in which a row may be delivered more than once as an exact copy.
SEQ_LOGS = ("api_responses", "frontier_log", "attempt_log")


def table_path(data_dir: str, name: str) -> str:
    """Location of a table: ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one crawl table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def once_per_seq(df: DataFrame) -> DataFrame:
    """Keep one row per ``seq``: repeated deliveries of a seq are exact copies."""
    return df.dropDuplicates(["seq"])


def read_log(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an append-only log with repeated deliveries removed."""
    return once_per_seq(read_table(spark, data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read a table folder as a stream of Parquet files with the declared schema.

    ``data_dir`` holds ``<name>.parquet``; a folder of part files works the same
    way, so new files dropped into it arrive as new micro-batches.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("pathGlobFilter", "*.parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_source_path(data_dir, name))


def stream_source_path(data_dir: str, name: str) -> str:
    """Folder a stream reads for a table: a folder named after the table, or the table file itself."""
    return table_path(data_dir, name)


def empty_like(spark: SparkSession, name: str) -> DataFrame:
    """An empty DataFrame with a table's schema."""
    return spark.createDataFrame([], SCHEMAS[name])


def utc_wall(col) -> F.Column:
    """A TIMESTAMP as a TIMESTAMP_NTZ holding its UTC wall time (session zone is UTC)."""
    return F.col(col).cast(T.TimestampNTZType()) if isinstance(col, str) else col.cast(T.TimestampNTZType())
