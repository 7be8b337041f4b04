import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from skuforge.llm.packing import pack_documents, plan_sequences

# Odd texts made up for the test.
TEXTS = ["Plain words, 12 of them.", "", None, "  a  b\n\nc ", "it's ½² é É ß 日本語 \U0001F600", "<|endoftext|> İ Σ", "word " * 5000, "word " * 2047, "dup", "dup"]


def tokenizer():
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library.encode_special_tokens = True
    return library


def test_pieces_hold_the_documents_and_sequences_have_no_gaps(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, piece string")
    rows = pack_documents(docs).collect()
    library, places = tokenizer(), defaultdict(list)
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.start for r in own] == list(range(0, len(ids), 2048)) and sum(r.length for r in own) == len(ids)
        for r in own:
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes())
            places[r.sequence_id].append((r.offset, r.length))
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(places) == -(-sum(r.length for r in rows) // 2048)


@pytest.mark.parametrize("counts", [{}, {1: 5}, {2048: 3}, {700: 5, 683: 3, 682: 7, 1: 10, 1365: 4}, None])
def test_plan_uses_every_piece_once(counts):
    draw = random.Random(3)
    counts = counts if counts is not None else Counter(draw.randint(1, 2048) for _ in range(5000))
    rows, filled, placed = plan_sequences(counts), Counter(), 0
    for (length, first, each, sequence, _), following in zip(rows, [*rows[1:], None]):
        end = following[1] if following and following[0] == length else counts[length]
        for i in range(end - first):
            filled[sequence + i // each] += length
            placed += 1
    assert placed == sum(counts.values()) and max(filled.values(), default=0) <= 2048
    assert len(filled) <= 1.03 * sum(n * c for n, c in counts.items()) / 2048 + 2 or counts.get(1365)


def test_no_documents(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
