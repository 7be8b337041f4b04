"""Repairs the order of turns in conversations at the least cost."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skuforge.llm.storage import saved
from skuforge.llm.turn_automaton import DELETE, FOLLOWS, INSERT, KEEP, ROLES, START, repairs
from skuforge.session import prepare

# White space is the space and the control characters from tab to carriage return.
LAST_SIGN = r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z"
NAMES = {i: name for name, i in zip(("system", "user", "assistant"), ROLES.values())}
LEGAL = ("su", "ua", "au")
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal"]
ORDER = ["turn", "role", "digest"]  # nulls first


def _turns(rows: DataFrame) -> DataFrame:
    """Turns with null role and text as one space, and a digest that is equal for equal texts."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(" "))
    return rows.select("conv_id", F.col("turn").cast("bigint").alias("turn"), F.coalesce(F.col("role").cast("string"), F.lit(" ")).alias("role"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"), text.alias("text"))


def _with_faults(turns: DataFrame) -> DataFrame:
    """Replace the text by the turn's first fault: blank, duplicate, truncated or ''."""
    sign = F.regexp_extract("text", LAST_SIGN, 1)
    ending = turns.withColumn("ending", F.when(sign == "", F.lit("blank")).when(~sign.isin(".", "!", "?"), F.lit("truncated")).otherwise("")).drop("text")
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn")) > 1
    dealt = ending.repartition("conv_id")
    return dealt.select("conv_id", *ORDER, F.when((F.col("ending") != "blank") & again, F.lit("duplicate")).otherwise(F.col("ending")).alias("fault"))


def _sign(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Fold sorted turns into one row per conversation: counts of faults, and its signature in reverse."""
    current, turns, letters, last_initial, counts = None, [], bytearray(), None, dict.fromkeys(COUNTS, 0)
    started = False

    def finished() -> tuple:
        gaps = turns[1] - turns[0] + 1 - turns[2] if turns else 0
        return current, gaps, *[counts[c] for c in COUNTS[1:]], letters[::-1].decode()

    for batch in batches:
        found = []
        for conv_id, turn, role, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "fault"))):
            if not started or conv_id != current:
                if started:
                    found.append(finished())
                started, current, turns, letters, last_initial, counts = True, conv_id, [], bytearray(), None, dict.fromkeys(COUNTS, 0)
            if turn is not None:
                turns = [turns[0], turn, turns[2] + (turn != turns[1])] if turns else [turn, turn, 1]
            initial = role[:1]
            counts["illegal"] += last_initial is not None and last_initial + initial not in LEGAL
            last_initial = initial
            if fault:
                counts[fault] += 1
            letter = "x" if fault in ("blank", "duplicate") else initial if initial in ROLES else "o"
            letters += (letter.upper() if fault == "truncated" else letter).encode()
        yield _rows(found, schema)
    if started:
        yield _rows([finished()], schema)


def _rows(found: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(list(zip(*found)) or [[]] * len(schema), schema)], schema=schema)


def _price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each reversed signature by the cost and the letters of the cheapest edits."""
    kept: list[pa.RecordBatch] = []

    def endings() -> Iterator[str]:
        for batch in batches:
            kept.append(batch)
            yield from batch.column("ending").to_pylist()

    found: list[tuple[int, str]] = []
    for result in repairs(endings()):
        found.append(result)
        if len(found) == kept[-1].num_rows:
            batch, costs = kept.pop(), list(zip(*found))
            kept, found = [], []
            columns = [batch.column(c) for c in ("conv_id", *COUNTS)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(costs[0], pa.int64()), pa.array(costs[1], pa.string())], names=["conv_id", *COUNTS, "cost", "audit"])


def apply_edits(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """The repaired (role, text) turns of a conversation."""
    state = START
    for letter in audit:
        role, text = ("", "") if letter == INSERT else next(turns)
        if letter == DELETE:
            continue
        if letter == KEEP:
            state = ROLES[role[:1]]
        else:
            state = FOLLOWS[state]
            role = NAMES[state]
        yield role, text


def _apply(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Fold each conversation's report and the turns behind it into the report and a hash of the repaired turns."""
    rows = ((batch, *row) for batch in batches for row in zip(range(batch.num_rows), *(batch.column(c).to_pylist() for c in ("audit", "role", "text"))))
    row, found = next(rows, None), []
    while row:
        batch, i, audit = row[:3]
        report = tuple(batch.column(f.name)[i].as_py() for f in schema if f.name != "repaired_sha256")

        def turns() -> Iterator[tuple[str, str]]:
            nonlocal row
            while (row := next(rows, None)) and row[2] is None:
                yield row[3], row[4]

        source, sha = turns(), hashlib.sha256()
        for n, (role, text) in enumerate(apply_edits(audit, source)):
            sha.update(f"{chr(10) if n else ''}{role}:{text}".encode())
        next(source, None)  # read on to the next report; every turn has been used
        found.append((*report, sha.hexdigest()))
        if len(found) == 1000:
            yield _rows(found, schema)
            found = []
    yield _rows(found, schema)


def repair_turns(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, and the cheapest edits that give it a legal order of turns.

    ``rows`` has conv_id, turn, role and text. ``conversations`` may name further
    conv_ids to report although they have no turn left. A legal conversation is
    empty, or an optional system turn and one or more pairs of user and assistant;
    roles count by their first letter.

    Columns: conv_id; gaps in the turn numbers; turns whose first fault is to be
    blank, a duplicate of an earlier turn or truncated (no full stop, exclamation or
    question mark at its end); illegal neighbours; cost; audit, the letters of the
    edits Keep, Rerole, Delete and Insert in order; repaired_sha256, of the repaired
    ``role:text`` turns joined by newlines.

    Turns are read by turn number, nulls first, equal ones by role and digest of the text.
    Null role and text count as one space, a null conv_id as a conversation. Of
    equally cheap repairs the one whose letters come first is taken. One task reads
    a conversation's turns in order and holds one letter for each, never the texts.
    Other columns are ignored; empty tables give no rows.
    """
    prepare(rows.sparkSession)
    turns = _turns(rows)
    id_type = rows.schema["conv_id"].dataType
    signed = T.StructType([T.StructField("conv_id", id_type), *[T.StructField(c, T.LongType()) for c in COUNTS], T.StructField("ending", T.StringType())])
    report = T.StructType([*signed.fields[:-1], T.StructField("cost", T.LongType()), T.StructField("audit", T.StringType())])
    final = T.StructType([*report.fields, T.StructField("repaired_sha256", T.StringType())])
    arrow_signed, arrow_final = _arrow(signed), _arrow(final)

    sorted_turns = _with_faults(turns).sortWithinPartitions("conv_id", *ORDER)
    signatures = sorted_turns.mapInArrow(lambda batches: _sign(batches, arrow_signed), signed)
    if conversations is not None:
        silent = conversations.select(F.col("conv_id").cast(id_type)).distinct().join(turns.select("conv_id").distinct().withColumnRenamed("conv_id", "present"), F.col("conv_id").eqNullSafe(F.col("present")), "left_anti")
        signatures = signatures.unionByName(silent.select("conv_id", *[F.lit(0).cast("bigint").alias(c) for c in COUNTS], F.lit("").alias("ending")))
    signatures = saved(signatures, "turn-signatures")
    # Conversations with equal signatures may lie in several ranges, so a common one is no single task.
    ranges = signatures.repartitionByRange("ending", "conv_id").sortWithinPartitions("ending", "conv_id")
    priced = ranges.mapInArrow(_price, report)

    # Each report is followed by the turns it is about.
    first = priced.select("*", *[F.lit(None).cast(t).alias(c) for c, t in (("turn", "bigint"), ("role", "string"), ("digest", "binary"), ("text", "string"))])
    behind = turns.select("conv_id", *[F.lit(None).cast("bigint").alias(c) for c in (*COUNTS, "cost")], F.lit(None).cast("string").alias("audit"), *ORDER, "text")
    lined_up = first.unionByName(behind).repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER)
    return lined_up.mapInArrow(lambda batches: _apply(batches, arrow_final), final)


def _arrow(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)
