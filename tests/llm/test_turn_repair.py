import hashlib
import itertools
import random
import re

from skuforge.llm.turn_automaton import repairs
from skuforge.llm.turn_repair import apply_edits, repair_turns

LEGAL = re.compile("(s?(ua)+)?")
SCHEMA = "conv_id bigint, turn bigint, role string, text string, audit string, cost int"


def cheapest(letters):
    """Every edit of a short signature tried out: (cost, edits) of the best legal one."""
    found = []

    def go(i, roles, edits, cost, inserted):
        if cost > 4 * len(letters):  # deleting everything is always legal
            return
        if i == len(letters):
            if LEGAL.fullmatch(roles):
                found.append((cost, edits))
        else:
            go(i + 1, roles, edits + "D", cost + 4, 0)
            if letters[i] != "x":
                more = 3 * letters[i].isupper()
                go(i + 1, roles + letters[i].lower(), edits + "K", cost + more, 0)
                for role in "ua":
                    go(i + 1, roles + role, edits + "R", cost + more + 3, 0)
        if inserted < 3:
            for role in "ua":
                go(i, roles + role, edits + "I", cost + 3, inserted + 1)

    go(0, "", "", 0, 0)
    return min(found)


def test_edits_equal_the_best_of_all_tried():
    signatures = ["".join(s) for n in range(4) for s in itertools.product("suaoxUA", repeat=n)]
    rng = random.Random(0)
    signatures += ["".join(rng.choice("suaxU") for _ in range(5)) for _ in range(40)]
    endings = sorted(s[::-1] for s in signatures)
    assert list(repairs(endings)) == [cheapest(e[::-1]) for e in endings]


def plainly(turns):
    """Faults, signature, and repaired hash of one conversation's sorted turns."""
    seen, letters, counts = set(), "", dict(blank=0, duplicate=0, truncated=0)
    for _, role, text in turns:
        body = text.strip(" \t\n\v\f\r")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        letter = "x" if fault in ("blank", "duplicate") else role[:1] if role[:1] in tuple("sua") else "o"
        letters += letter.upper() if fault == "truncated" else letter
    numbers = [t for t, *_ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    (cost, audit), = repairs([letters[::-1]])
    repaired = "\n".join(f"{r}:{t}" for r, t in apply_edits(audit, iter([t[1:] for t in turns])))
    return gaps, *counts.values(), illegal, cost, audit, hashlib.sha256(repaired.encode()).hexdigest()


def test_reports_equal_a_plain_replay(spark):
    # The turns are made up for the test.
    rng = random.Random(4)
    texts = ["Hi.", "Hi", "", " \n", "Why?\t", " ", "No\x1f", "é!", None, "Long words. " * 4000]
    rows = []
    for conv in range(120):
        turn = rng.choice([0, 5, -2])
        for _ in range(rng.choice([1, 2, 3, 6, 12])):
            rows.append((conv, turn, rng.choice(["user", "assistant", "system", "user", "assistant", "tool", None, ""]), rng.choice(texts), "x", 1))
            turn += rng.choice([1, 1, 1, 3])
    rows += [(500, None, "user", "Hello.", None, None)] * 2 + [(500, 3, "assistant", "Yes.", None, None), (501, None, "user", "a.", None, None)]
    expected = {}
    for conv in {r[0] for r in rows}:
        turns = [(t, r if r is not None else " ", x if x is not None else " ") for c, t, r, x, *_ in rows if c == conv]
        expected[conv] = plainly(sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0)))
    empty = hashlib.sha256(b"").hexdigest()
    expected[900] = (0, 0, 0, 0, 0, 0, "", empty)
    known = spark.createDataFrame([(c,) for c in [*expected, 900]], "conv_id bigint")
    got = repair_turns(spark.createDataFrame(rows, SCHEMA).repartition(5), known)
    assert got.columns == ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(expected) and {r[0]: r[1:] for r in found} == expected


def test_a_long_conversation_and_no_rows(spark):
    assert repair_turns(spark.createDataFrame([], SCHEMA)).count() == 0
    long = spark.range(30000).selectExpr("1L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat(id, '.') text")
    (row,) = repair_turns(long).collect()
    assert (row.gaps, row.illegal, row.cost, row.audit) == (0, 0, 0, "K" * 30000)
