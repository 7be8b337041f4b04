import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from skuforge.llm.source_divergence import source_divergence
from skuforge.llm.word_sort import sort_words, text_slices, word_pointers

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, term string, value int"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def plainly(rows):
    counts, documents, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        terms = TERM.findall(lower(text or ""))
        groups[lang or ""].add(source or "")
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= 10]

        def shares(count):
            n = sum(count[t] for t in kept)
            return {t: 1 + 1000000000 * (count[t] + 2) // (n + 2 * len(kept)) for t in kept}

        share = {s: shares(counts[lang, s]) for s in sources}
        usual = shares(sum((counts[lang, s] for s in sources), Counter()))
        far = lambda p, q: (p - q) ** 2 // (p + q)
        for s in sources:
            pairs = [(o, sum(far(share[s][t], share[o][t]) for t in kept)) for o in sources - {s}]
            terms = [(t, far(share[s][t], usual[t])) for t in kept if counts[lang, s][t] and share[s][t] > usual[t]]
            for part, found, limit in (("pair", pairs, None), ("term", terms, 10)):
                found.sort(key=lambda f: (-f[1], f[0].encode()))
                out |= {(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(found[:limit])}
    return out


def test_equals_a_plain_count(spark):
    rng = random.Random(3)
    words = ["the", "The", "straße", "STRASSE", "É", "é", "日本語の文章", "internationalisation", "internationalist", "a", "I", "x" * 3000, "x" * 3001, "\U0001F600"]
    rows = []
    for i in range(400):
        text = "".join(rng.choice(words) + rng.choice(" .\n0_'") for _ in range(rng.choice([0, 1, 5, 60])))
        rows.append((i, text, rng.choice(["en", "fr", None, ""]), rng.choice(["a", "b", "é", None, "Z"]), "t", 1))
    rows += [(900, None, "xx", "only", "t", 1), (901, "one word", "yy", "s1", "t", 1), (902, "", "yy", "s2", None, None), rows[5], rows[5]]
    got = source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found)) and set(found) == plainly(rows)


def test_no_rows(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_words_sort_by_bytes_in_slices_of_any_size():
    rng = random.Random(1)
    texts = ["".join(rng.choice("abAB é.\U0001F600") for _ in range(rng.choice([0, 3, 40, 400]))) for _ in range(3000)]
    column = pa.array(["skipped", *texts, None])[1:]
    for size in (10, 5000, 1 << 30):
        seen = 0
        for first, data, text_ends in text_slices(column, size):
            assert first == seen
            seen += len(text_ends)
            starts, ends, owners = word_pointers(data, text_ends)
            expected = [(w.encode(), i) for i, t in enumerate(texts[first:seen]) for w in TERM.findall(lower(t))]
            order, changes = sort_words(data, starts, ends)
            got = [(data[starts[o]:ends[o]].tobytes(), int(owners[o])) for o in order]
            assert got == sorted(expected)
            assert changes.tolist() == [i == 0 or got[i][0] != got[i - 1][0] for i in range(len(got))]
        assert seen == len(texts) + 1
