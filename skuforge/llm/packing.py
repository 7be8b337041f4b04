"""Documents as token pieces, packed into as few training sequences of a fixed length as possible."""

from __future__ import annotations

import bisect
import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skuforge.llm.merges import Merges, distinct, gather, split_at_spaces, starts_of
from skuforge.llm.storage import read, saved, slices, texts_of

CAPACITY = 2048
AT_ONCE = 24_000_000
END = 0  # the id written behind every document
# How the vocabulary cuts text that is in lower case: contractions, words, single digits, other signs.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
# Western signs, on which normalisation beyond lower case has no effect.
PLAIN = r"[\n!-~¡-ÿ]*"


class WordTokens:
    """Ids of many texts by a tokenizer file whose words end in a mark of their own.

    Words of western letters, nearly all, go through one replay of the file's merges;
    pieces with any other sign go through the ``tokenizers`` library.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(definition)
        self.library.encode_special_tokens = True
        model = json.loads(definition)["model"]
        ids, end = model["vocab"], model["end_of_word_suffix"]
        # Bytes are written as one printable sign each: their own, or the next one from U+0100 on.
        own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        spare = iter(range(0x100, 0x200))
        signs = [chr(b if b in own else next(spare)) for b in range(256)]
        self.inner = np.array([ids[s] for s in signs], np.int32)
        self.final = np.array([ids[s + end] for s in signs], np.int32)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left, right, made = (np.array(x, np.int64) for x in zip(*((ids[a], ids[b], ids[a + b]) for a, b in pairs)))
        self.merges = Merges(left, right, np.arange(len(made)), made)
        self.pattern, self.plain = regex.compile(PATTERN), regex.compile(PLAIN)

    def words(self, piece: str) -> list[str]:
        """A piece cut by the pattern; most are a word, or a word and one sign."""
        if piece.isalpha():
            return [piece]
        if piece[:-1].isalpha() and not piece[-1].isalnum() and piece[-1] not in "\n\x85\xa0":
            return [piece[:-1], piece[-1]]
        return self.pattern.findall(piece)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by END, and each text's first id."""
        pieces, at, firsts = split_at_spaces([t.replace("\n", " ") for t in texts])
        plain = [(p.isalpha() and p.isascii()) or (self.plain.fullmatch(p) is not None and "<|" not in p) for p in pieces]
        cut = [self.words(p.lower()) if ok else [] for p, ok in zip(pieces, plain)]
        words, places = distinct([w for c in cut for w in c])
        encoded = [w.encode() for w in words]
        starts = starts_of(np.array([len(w) for w in encoded], np.int64))
        raw = np.frombuffer(b"".join(encoded), np.uint8)
        tokens = self.inner[raw]
        tokens[starts[1:] - 1] = self.final[raw[starts[1:] - 1]]
        ids, starts = gather(*self.merges.replay(tokens, starts), places)
        starts = starts[starts_of(np.array([len(c) for c in cut], np.int64))]
        others = [i for i, ok in enumerate(plain) if not ok]
        found = [e.ids for e in self.library.encode_batch_fast([pieces[i] for i in others], add_special_tokens=False)]
        # The table of pieces is followed by what the library encoded, and by END.
        number = np.arange(len(pieces))
        number[others] = len(pieces) + np.arange(len(others))
        counts = np.concatenate([np.diff(starts), np.array([*map(len, found), 1], np.int64)])
        ids = np.concatenate([ids, *(np.array(f, np.int32) for f in found), np.array([END], np.int32)])
        ids, starts = gather(ids, starts_of(counts), np.insert(number[at], firsts[1:], len(counts) - 1))
        return ids, starts[firsts + np.arange(len(firsts))]


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, at_once: int = AT_ONCE) -> DataFrame:
    """Documents as pieces of at most ``capacity`` tokens: doc_id, piece, start, length, ids_crc32, block, nth.

    A null text is empty and gives one piece, of the closing id. ``block`` names the
    batch that made the piece, ``nth`` counts the pieces of equal length in it. A task
    encodes texts of about ``at_once`` characters together: fewer take less memory and more time.
    """
    with open(tokenizer_path, encoding="utf-8") as definition:
        shared = docs.sparkSession.sparkContext.broadcast(definition.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, block = None, TaskContext.get().partitionId() << 32
        for batch in batches:
            coder = coder or WordTokens(shared.value)
            texts = texts_of(batch)
            for a, b in slices(texts, at_once):
                ids, bounds = coder.encode(texts[a:b])
                ids = ids.astype("<u4")
                totals = np.diff(bounds)
                counts = -(-totals // capacity)
                doc = np.repeat(np.arange(b - a), counts)
                piece = np.arange(len(doc)) - np.repeat(starts_of(counts)[:-1], counts)
                start = piece * capacity
                length = np.minimum(capacity, totals[doc] - start)
                begin = bounds[doc] + start
                crc = [zlib.crc32(ids[i : i + n]) for i, n in zip(begin.tolist(), length.tolist())]
                order = np.argsort(length, kind="stable")
                runs = starts_of(np.bincount(length))
                nth = np.empty(len(length), np.int64)
                nth[order] = np.arange(len(length)) - runs[length[order]]
                columns = [batch.column("doc_id").slice(a, b - a).take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(crc, pa.int64()), pa.array(np.full(len(doc), block)), pa.array(nth)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32", "block", "nth"])
                block += 1

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(run, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, block bigint, nth bigint")


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces go, from how many there are of each length.

    Pieces above a third of the capacity fit at most twice into a sequence: from the
    longest on, each is matched with the longest partner that fits. The others then
    go, longest first, where they leave the least room. Equal pieces and equal
    sequences are handled together, so the work depends on the capacity only.

    Rows (length, first, per_sequence, sequence, offset), by length and first: pieces
    of that length, counted from ``first`` up to the next row, fill the sequences from
    ``sequence`` on, so many to each, beginning at ``offset``.
    """
    left = {n: c for n, c in counts.items() if c}
    done = dict.fromkeys(left, 0)
    rows: list[tuple[int, int, int, int, int]] = []
    rooms: dict[int, list[tuple[int, int]]] = {}  # sequences (first, how many) by the room that they have left
    sizes: list[int] = []
    opened = 0

    def put(length: int, each: int, first: int, many: int, offset: int) -> None:
        rows.append((length, done[length], each, first, offset))
        done[length] += each * many
        left[length] -= each * many

    def leave(room: int, first: int, many: int) -> None:
        if room and room not in rooms:
            bisect.insort(sizes, room)
        if room:
            rooms.setdefault(room, []).append((first, many))

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        length = large[-1]
        if not left[length]:
            large.pop()
            continue
        at = bisect.bisect_right(large, capacity - length) - 1
        while at >= 0 and not left[large[at]]:
            large.pop(at)
            at -= 1
        partner = large[at] if at >= 0 else 0
        many = min(left[length], left[partner]) if partner and partner != length else left[length] // 2 if partner else left[length]
        if not many:
            partner, many = 0, left[length]
        put(length, 1, opened, many, 0)
        if partner:
            put(partner, 1, opened, many, length)
        leave(capacity - length - partner, opened, many)
        opened += many
    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            at = bisect.bisect_left(sizes, length)
            if at == len(sizes):
                leave(capacity, opened, -(-left[length] // (capacity // length)))
                opened += -(-left[length] // (capacity // length))
                continue
            room = sizes[at]
            first, many = rooms[room].pop()
            each = min(room // length, left[length])
            used = min(many, left[length] // each)
            if used < many:
                rooms[room].append((first + used, many - used))
            if not rooms[room]:
                del rooms[room]
                sizes.pop(at)
            put(length, each, first, used, capacity - room)
            leave(room - each * length, first, used)
    return sorted(rows)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of ``token_pieces`` with the sequence_id and offset that each one gets.

    Only the number of pieces of each length, at most ``capacity`` figures, goes to
    the driver. Pieces of one length are numbered through over all blocks.
    """
    pieces = saved(pieces, "pieces")
    blocks = pieces.groupBy("length", "block").count()
    before = F.coalesce(F.sum("count").over(Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = saved(blocks.withColumn("before", before), "piece-counts")
    totals = {r.length: r.total for r in blocks.groupBy("length").agg(F.sum("count").alias("total")).collect()}
    table = np.array(plan_sequences(totals, capacity), np.int64).reshape(-1, 5)
    plan = pieces.sparkSession.sparkContext.broadcast((table[:, 0] << 44 | table[:, 1], table))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, rows = plan.value
        for batch in batches:
            length, index = (batch.column(c).to_numpy() for c in ("length", "index"))
            _, first, each, sequence, offset = rows[np.searchsorted(keys, length << 44 | index, side="right") - 1].T
            columns = [*batch.columns[:-1], pa.array(sequence + (index - first) // each), pa.array(offset + (index - first) % each * length)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "sequence_id", "offset"])

    numbered = pieces.join(blocks.drop("count"), ["length", "block"]).select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("index"))
    return numbered.mapInArrow(place, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, at_once: int = AT_ONCE) -> DataFrame:
    """All documents as packed pieces; ``tokenizer_dir`` defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(token_pieces(docs, os.path.join(folder, "word_bpe_49k.json"), at_once=at_once))


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` packed into sequences of 2,048 tokens."""
    return pack_documents(read(spark, data_dir, "documents"))
