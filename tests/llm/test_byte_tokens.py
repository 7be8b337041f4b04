import base64
import hashlib
import os

import tiktoken
from pyspark.sql import types as T

from skuforge.llm.byte_tokens import PATTERN, encode_texts, load_ranks, token_digests

# Odd texts made up for the test: white space runs, repeated signs, several scripts, contractions.
TEXTS = [
    "The quick brown fox, the quick brown fox.", "", None, " ", "  a  b ", "a \n b\n\n c  ", "aaaaaaaaa !!!!!!!!", "it's 12345 o'clock 'll x",
    "日本語のテキスト \U0001F600\U0001F600 é é", "x　y z\t", "<|endoftext|>", "word " * 3000, "The quick brown fox, the quick brown fox.",
]


def reference():
    ranks = load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(ranks)}, special_tokens={})


def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_ids_and_round_trip_equal_the_library(spark):
    schema = "doc_id bigint, text string, n_tokens int"  # the last column clashes with a result's name
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], schema)
    library = reference()
    rows = {r.doc_id: r for r in token_digests(docs, path()).collect()}
    ids = {r.doc_id: r.ids for r in encode_texts(docs, path()).collect()}
    for i, text in enumerate(TEXTS):
        expected = library.encode_ordinary(text or "")
        assert ids[i] == expected
        assert rows[i].n_tokens == len(expected)
        assert rows[i].ids_sha256 == hashlib.sha256(",".join(map(str, expected)).encode()).hexdigest()
        assert rows[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_merges_that_open_a_lower_rank(spark, scratch):
    # A vocabulary made up so that "ab" ranks after "abc": joining "ab" opens a pair of a lower rank.
    tokens = [bytes([i]) for i in range(256)] + [b"abc", b"ab", b"abab"]
    with open(f"{scratch}/ranks", "wb") as out:
        out.write(b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(tokens)))
    library = tiktoken.Encoding("odd", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    texts = ["abcabc", "ababab", "xabcab", "abc ab"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    assert {r.doc_id: r.ids for r in encode_texts(docs, f"{scratch}/ranks").collect()} == {i: library.encode_ordinary(t) for i, t in enumerate(texts)}


def test_no_rows(spark):
    docs = spark.createDataFrame([], T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType())]))
    assert token_digests(docs, path()).collect() == []
