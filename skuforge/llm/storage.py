"""Tables a job writes for itself in the cluster's shared folder, and batch helpers."""

from __future__ import annotations

from collections.abc import Iterator
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skuforge.session import prepare, scratch_path


# Where each table of this process lies that ``saved`` wrote.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``<data_dir>/<name>.parquet``."""
    return prepare(spark).read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write rows once as Parquet below ``spark.checkpoint.dir`` and read them back.

    Cuts lineage: a lost executor costs only the tasks it was running.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Delete a table that ``saved`` wrote, once nothing reads it any more."""
    spark, path = table.sparkSession, _folders.pop(table)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def sampled(rows: DataFrame, most: int) -> DataFrame:
    """At most about ``most`` rows, drawn by doc_id (if there is one) and text.

    So equal or missing texts of different documents are drawn like any others.
    """
    share = min(most / max(rows.count(), 1), 1)
    return rows.where(F.pmod(F.xxhash64(*[c for c in ("doc_id", "text") if c in rows.columns]), F.lit(1 << 20)) < int(share * (1 << 20)))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Every fourth document by the CRC-32 of its id as text; never used for learning."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def slices(texts: list[str], max_chars: int = 1_000_000) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of texts of about ``max_chars`` characters; a longer text is a range of its own."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > max_chars:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def texts_of(batch: pa.RecordBatch, name: str = "text") -> list[str]:
    """A text column as Python strings; null is the empty text."""
    return [t or "" for t in batch.column(name).to_pylist()]
