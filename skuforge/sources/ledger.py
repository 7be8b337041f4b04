"""Tables that a job publishes step by step, so that a stopped job can go on where it was.

Every table lies in parts, one for each unit of work (a batch, or a step of a run).
A part is written to a folder of its own first and listed in the ledger afterwards,
in one small file for all tables of the unit. Readers follow the ledger only: they
see all of a unit or nothing, never a half-written part. A unit that is published
again replaces its own parts and no others.

One writer at a time may publish to a ledger.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENTRIES = "position bigint, name string, unit string, path string"


def read_if_present(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame | None:
    """A Parquet folder, or None when nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class Ledger:
    """The published tables below one folder, which every executor can reach."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def entries(self) -> list[Row]:
        """The current part of every table and unit, oldest first."""
        listed = read_if_present(self.spark, f"{self.folder}/ledger", ENTRIES)
        current = {}
        for entry in sorted(listed.collect() if listed else [], key=lambda e: e.position):
            current.pop((entry.name, entry.unit), None)
            current[entry.name, entry.unit] = entry
        return list(current.values())

    def has(self, name: str, unit: str) -> bool:
        """Whether a unit's part of a table is published."""
        return any((e.name, e.unit) == (name, unit) for e in self.entries())

    def publish(self, unit: str, tables: dict[str, DataFrame], partition_by: dict[str, str] | None = None) -> None:
        """Write a unit's part of each table, then list them together.

        ``partition_by`` names a column for tables that are stored in one folder for
        each of its values. A DataFrame with the single column ``value`` is written as
        lines of text.
        """
        position = max((e.position for e in self.entries()), default=0) + 1
        written = []
        for name, rows in tables.items():
            path = f"{self.folder}/{name}/part={uuid.uuid4().hex}"
            writer = rows.write
            if partition_by and name in partition_by:
                writer = writer.partitionBy(partition_by[name])
            writer.text(path) if rows.columns == ["value"] else writer.parquet(path)
            written.append((position, name, unit, path))
        self.spark.createDataFrame(written, ENTRIES).coalesce(1).write.mode("append").parquet(f"{self.folder}/ledger")

    def _read(self, name: str, entries: list[Row], schema: T.StructType) -> DataFrame:
        if not entries:
            return self.spark.createDataFrame([], schema)
        parts = self.spark.read.schema(schema).option("basePath", f"{self.folder}/{name}").parquet(*[e.path for e in entries])
        return parts.select(schema.fieldNames())

    def table(self, name: str, schema: T.StructType, unit: str | None = None, before: str | None = None) -> DataFrame:
        """All published rows of a table, those of one unit, or those of all units but ``before``.

        A table nobody wrote is empty.
        """
        return self._read(name, [e for e in self.entries() if e.name == name and unit in (None, e.unit) and e.unit != before], schema)

    def latest(self, name: str, schema: T.StructType, before: str | None = None) -> DataFrame | None:
        """The part published last: the current snapshot of a table that each unit writes in full.

        A unit that builds on the last snapshot names itself in ``before``, so that it
        never builds on its own when it is repeated.
        """
        entries = [e for e in self.entries() if e.name == name and e.unit != before]
        return self._read(name, entries[-1:], schema) if entries else None

    def lines(self, name: str) -> DataFrame:
        """All published lines of a text table, in column ``value``."""
        paths = [e.path for e in self.entries() if e.name == name]
        return self.spark.read.text(paths) if paths else self.spark.createDataFrame([], "value string")


def json_lines(rows: DataFrame) -> DataFrame:
    """One JSON object a row in column ``value``, keys sorted at every level, nulls kept."""
    def ordered(column, kind):
        if not isinstance(kind, T.StructType):
            return column
        return F.struct(*[ordered(column[f.name], f.dataType).alias(f.name) for f in sorted(kind.fields, key=lambda f: f.name)])

    fields = sorted(rows.schema.fields, key=lambda f: f.name)
    return rows.select(F.to_json(F.struct(*[ordered(F.col(f.name), f.dataType).alias(f.name) for f in fields]), {"ignoreNullFields": "false"}).alias("value"))
