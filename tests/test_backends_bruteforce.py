"""Python-backend queries against a plain-Python brute force over the dirty tables.

These queries have no SQL statement (SQL cannot state Python's Unicode rules),
so each is recomputed here row by row from the collected input.
"""

import math
import re
from collections import Counter, defaultdict

import pytest

from ledgerline import jobs
from ledgerline.sources.tables import read_table


def _nan(a):
    return isinstance(a, float) and math.isnan(a)


# Built-in column semantics: NaN sorts above every number; NULL compares false.
def native_tier(a):
    if a is None:
        return "basic"
    if _nan(a) or a > 3000:
        return "premium"
    return "standard" if a > 1000 else "basic"


def native_risk(a, ch):
    if a is None:
        return 0.1
    above = _nan(a) or a > 3000
    if above and ch == "online":
        return 0.9
    return 0.5 if (_nan(a) or a > 1000) else 0.1


def native_norm(ch):
    if ch is None:
        return None
    return re.sub("[^a-zA-Z]", "", ch.strip(" ")).upper()


def native_key(cid, day, ch):
    parts = [str(cid) if cid is not None else None,
             day.replace("-", "") if day is not None else None,
             ch[:3].upper() if ch is not None else None]
    return "_".join(p for p in parts if p is not None)


# Row-function semantics.
def udf_tier(a):
    if a is None or _nan(a):
        return "basic"
    return "premium" if a > 3000 else "standard" if a > 1000 else "basic"


def udf_risk(a, ch):
    if a is None or _nan(a):
        return 0.1
    return 0.9 if a > 3000 and ch == "online" else 0.5 if a > 1000 else 0.1


def udf_norm(ch):
    if ch is None:
        return "UNKNOWN"
    return "".join(c for c in ch.strip().upper() if "A" <= c <= "Z")


def udf_key(cid, day, ch):
    if cid is None or day is None:
        return "UNKNOWN"
    return f"{cid}_{day.replace('-', '')}_{(ch or 'X')[:3].upper()}"


# Batch-function semantics: right-closed bins, NULL passed through.
def pandas_tier(a):
    if a is None or _nan(a) or a == -math.inf:
        return None
    return "basic" if a <= 1000 else "standard" if a <= 3000 else "premium"


def pandas_norm(ch):
    if ch is None:
        return None
    return re.sub("[^A-Z]", "", ch.strip().upper())


@pytest.fixture(scope="module")
def completed(spark, sf_dir):
    rows = read_table(spark, sf_dir, "txns").filter("status = 'completed'").collect()
    return [(r["transaction_id"], r["customer_id"], r["amount"], r["transaction_date"],
             r["channel"], r["ingested_at"]) for r in rows]


def _multiset(rows):
    return Counter(tuple("NaN" if _nan(v) else v for v in r) for r in rows)


def test_row_udf_enrichment(spark, sf_dir, completed):
    got = _multiset((r["transaction_id"], r["ingested_at"], r["tier"], r["risk_score"],
                     r["channel_norm"], r["row_key"])
                    for r in jobs.enrich_udf(spark, sf_dir).collect())
    want = _multiset((t, ts, udf_tier(a), udf_risk(a, ch), udf_norm(ch), udf_key(c, d, ch))
                     for t, c, a, d, ch, ts in completed)
    assert got == want


def test_pandas_enrichment(spark, sf_dir, completed):
    got = _multiset((r["transaction_id"], r["ingested_at"], r["tier"], r["channel_norm"])
                    for r in jobs.enrich_pandas(spark, sf_dir).collect())
    want = _multiset((t, ts, pandas_tier(a), pandas_norm(ch))
                     for t, c, a, d, ch, ts in completed)
    assert got == want


def _summary(rows, tier, norm, risk=None):
    groups = defaultdict(list)
    for t, c, a, d, ch, ts in rows:
        groups[tier(a)].append((risk(a, ch) if risk else None, norm(ch)))
    out = {}
    for key, items in groups.items():
        channels = {n for _, n in items if n is not None}
        mean = sum(r for r, _ in items) / len(items) if risk else None
        out[key] = (mean, len(items), len(channels))
    return out


def test_tier_summaries(spark, sf_dir, completed):
    got = {r["tier"]: (r["avg_risk"], r["txn_count"], r["channel_count"])
           for r in jobs.tier_summary_udf(spark, sf_dir).collect()}
    want = _summary(completed, udf_tier, udf_norm, udf_risk)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][1:] == want[k][1:]
        assert got[k][0] == pytest.approx(want[k][0])
    got = {r["tier"]: (None, r["txn_count"], r["channel_count"])
           for r in jobs.tier_summary_pandas(spark, sf_dir).collect()}
    assert got == _summary(completed, pandas_tier, pandas_norm)


def test_backend_agreement(spark, sf_dir, completed):
    got = {(r["field"], r["native_value"], r["udf_value"], r["pandas_value"]): r["rows"]
           for r in jobs.backend_agreement_check(spark, sf_dir).collect()}
    want = Counter()
    for t, c, a, d, ch, ts in completed:
        checks = [
            ("tier", native_tier(a), udf_tier(a), pandas_tier(a), True),
            ("channel_norm", native_norm(ch), udf_norm(ch), pandas_norm(ch), True),
            ("risk_score", f"{native_risk(a, ch):.1f}", f"{udf_risk(a, ch):.1f}", None, False),
            ("row_key", native_key(c, d, ch), udf_key(c, d, ch), None, False),
        ]
        for field, n, u, p, three_way in checks:
            if n != u or (three_way and n != p):
                want[(field, n, u, p)] += 1
    assert got == dict(want)
