"""Byte-level tokens: texts to token ids by a vocabulary of ranked byte strings, and back."""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from skuforge.llm.merges import Merges, distinct, gather, split_at_spaces, starts_of
from skuforge.llm.storage import read, slices, texts_of

# How the vocabularies' texts are cut before merging: contractions, words, numbers, other signs, white space.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def load_ranks(path: str) -> list[bytes]:
    """Byte strings of a rank file (``base64 rank`` lines), in rank order."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    return [base64.b64decode(token) for token, _ in sorted(pairs, key=lambda p: int(p[1]))]


class ByteTokens:
    """Encodes and decodes batches of texts with one vocabulary."""

    def __init__(self, vocabulary: list[bytes]) -> None:
        self.vocabulary = vocabulary
        ranks = {token: rank for rank, token in enumerate(vocabulary)}
        self.of_byte = np.array([ranks[bytes([i])] for i in range(256)], np.int32)
        pairs = [
            (ranks[token[:i]], ranks[token[i:]], rank)
            for token, rank in ranks.items() for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        self.merges = Merges(*np.array(pairs, np.int64).reshape(-1, 3).T, np.arange(len(vocabulary)))
        self.pattern = regex.compile(PATTERN)

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of strings that are each cut by the pattern, and each string's first id."""
        cut = [[p] if (p[1:] if p[:1] == " " else p).isalpha() else self.pattern.findall(p) for p in pieces]
        words, at = distinct([w for c in cut for w in c])
        encoded = [w.encode("utf-8", "surrogatepass") for w in words]
        ids, starts = self.merges.replay(self.of_byte[np.frombuffer(b"".join(encoded), np.uint8)], starts_of(np.array([len(w) for w in encoded], np.int64)))
        ids, firsts = gather(ids, starts, at)
        return ids, firsts[starts_of(np.array([len(c) for c in cut], np.int64))]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Texts as places in a table of different strings, and the table: (table ids, table starts, places, text starts).

        The pattern never joins what a single space between two signs separates, so
        texts are cut there and every different piece is encoded once. A text with
        other white space beside a space is one piece.
        """
        pieces, at, firsts = split_at_spaces(texts)
        loose = np.array([not p or p[0].isspace() or p[-1].isspace() for p in pieces], bool)[at]
        whole = np.logical_or.reduceat(loose, firsts[:-1]) if len(texts) else np.zeros(0, bool)
        begins = np.zeros(len(at), bool)
        begins[firsts[:-1]] = True
        inside = ~np.repeat(whole, np.diff(firsts))
        openers = [p for p, w in zip((pieces[i] for i in at[firsts[:-1]].tolist()), whole.tolist()) if not w]
        odd = [t for t, w in zip(texts, whole.tolist()) if w]
        used = np.zeros(len(pieces), bool)
        used[at[inside & ~begins]] = True
        number = np.cumsum(used) - 1
        table = [" " + pieces[i] for i in np.flatnonzero(used).tolist()]
        places = np.where(begins, -1, number[at])
        places[begins & inside] = len(table) + np.arange(len(openers))
        places[firsts[:-1][whole]] = len(table) + len(openers) + np.arange(len(odd))
        kept = inside | begins
        ids, starts = self.encode_pieces(table + openers + odd)
        counts = np.add.reduceat(kept.astype(np.int64), firsts[:-1]) if len(texts) else np.zeros(0, np.int64)
        return ids, starts, places[kept], starts_of(counts)

    def ids(self, texts: list[str]) -> list[list[int]]:
        """Token ids of every text."""
        table, starts, places, firsts = self.encode(texts)
        ids, begins = gather(table, starts, places)
        bounds = begins[firsts]
        return [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])]

    def decode(self, ids: list[int]) -> bytes:
        """Bytes that the ids stand for."""
        return b"".join(map(self.vocabulary.__getitem__, ids))


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, ids): the token ids of every whole text; null and empty texts have none."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(load_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = None
        for batch in batches:
            coder = coder or ByteTokens(vocabulary.value)
            table, starts, places, firsts = coder.encode(texts_of(batch))
            ids, begins = gather(table, starts, places)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(begins[firsts].astype(np.int32), ids.astype(np.int32))], ["id", "ids"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.selectExpr(f"`{id_col}` id", f"`{text_col}` text").mapInArrow(run, f"id {id_type}, ids array<int>").withColumnRenamed("id", id_col)


def digests(coder: ByteTokens, texts: list[str]) -> Iterator[tuple[int, str, str]]:
    """For every text the number of its ids, and SHA-256 of the ids as written and of the bytes they decode to."""
    ids, starts, places, firsts = coder.encode(texts)
    counts = np.diff(starts)
    listed, bounds, at = ids.tolist(), starts.tolist(), places.tolist()
    names = [f",{i}" for i in range(len(coder.vocabulary))]
    written = ["".join([names[i] for i in listed[a:b]]) for a, b in zip(bounds[:-1], bounds[1:])]
    decoded = [coder.decode(listed[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        text = "".join([written[i] for i in at[a:b]])[1:]
        yield int(counts[places[a:b]].sum()), hashlib.sha256(text.encode()).hexdigest(), hashlib.sha256(b"".join([decoded[i] for i in at[a:b]])).hexdigest()


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode every text, decode the ids again, and return digests of both.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas) and
    decoded_sha256 (of the decoded bytes). A null text counts as empty; repeated
    rows give repeated results; further columns of the input are ignored.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(load_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = None
        for batch in batches:
            coder = coder or ByteTokens(vocabulary.value)
            texts = texts_of(batch)
            rows = [row for a, b in slices(texts, 24_000_000) for row in digests(coder, texts[a:b])]
            n, ids_hash, decoded_hash = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(ids_hash, pa.string()), pa.array(decoded_hash, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token digests of ``documents`` by the multilingual byte vocabulary in ``tokenizer_dir`` (default: TOKENIZER_DIR)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_digests(read(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
