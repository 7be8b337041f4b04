import json

from skuforge.operators.responses import decode
from skuforge.sources.tables import once_per_seq, read_table


def _reject_constant(name):
    raise ValueError(name)


def _expected(row):
    b = (row.body or "").lower()
    if row.status_code == 429:
        block = "RATE_LIMIT"
    elif row.status_code == 403 and ("access denied" in b or "forbidden" in b):
        block = "IP_BAN"
    elif row.status_code == 403:
        block = "FORBIDDEN_CONTENT"
    elif "captcha" in b or "are you a robot" in b:
        block = "CAPTCHA"
    elif b.lstrip().startswith("<!doctype html>") or b.lstrip().startswith("<html"):
        block = "UNEXPECTED_FORMAT"
    else:
        block = "NOT_BLOCKED"
    if row.error is not None:
        return block, row.error
    if block != "NOT_BLOCKED":
        return block, block
    if row.status_code is None or not 200 <= row.status_code <= 299:
        return block, "http_error"
    try:
        value = json.loads(row.body or "", parse_constant=_reject_constant)
    except ValueError:
        return block, "invalid_json"
    if not value:
        return block, "empty_payload"
    return block, None


def test_decode_matches_python_rules(spark, data_root):
    for sub in ("sf0.01", "odd"):
        caps = once_per_seq(read_table(spark, f"{data_root}/{sub}", "api_responses"))
        got = {r.seq: (r.block_type, r.reason) for r in decode(caps).select("seq", "block_type", "reason").collect()}
        want = {r.seq: _expected(r) for r in caps.collect()}
        diff = {k: (got[k], want[k]) for k in want if got[k] != want[k]}
        assert not diff, list(diff.items())[:5]
