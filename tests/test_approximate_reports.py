"""Approximate delivery reports stay within their error bounds of the exact values."""

import base64
import json
from collections import defaultdict

from tripleloom import jobs
from tripleloom.sources.tables import read_table


def decoded_name(body):
    """(bucket, name) of a decodable envelope with a non-empty name, else None."""
    try:
        env = json.loads(body)
        payload = json.loads(base64.b64decode(env["message"]["data"]).decode("utf-8"))
    except Exception:
        return None
    if not isinstance(payload, dict):
        return None
    name, bucket = payload.get("name"), payload.get("bucket")
    name = name if isinstance(name, str) else ""
    bucket = bucket if isinstance(bucket, str) else ""
    return (bucket, name) if name else None


def test_distinct_objects_within_bounds(spark, sf001):
    groups = defaultdict(lambda: [0, set()])
    for r in read_table(spark, sf001, "upload_events").collect():
        d = decoded_name(r.body)
        if d:
            g = groups[(d[0], r.publish_time.date())]
            g[0] += 1
            g[1].add(d[1])
    got = {(r.bucket, r.day): (r.rows, r.distinct_objects) for r in jobs.distinct_objects_approx(spark, sf001).collect()}
    assert set(got) == set(groups)
    for k, (rows, names) in groups.items():
        assert got[k][0] == rows
        exact = len(names)
        err = abs(got[k][1] - exact)
        assert err <= (0.05 * exact if exact >= 100 else 2), (k, got[k][1], exact)


def test_latency_quantiles_within_rank_bound(spark, sf001):
    lags = defaultdict(list)
    for r in read_table(spark, sf001, "upload_events").collect():
        lags[r.bucket_id].append((r.received_at - r.publish_time).total_seconds() * 1000)
    got = {r.bucket_id: r for r in jobs.delivery_latency_quantiles(spark, sf001).collect()}
    assert set(got) == set(lags)
    for b, xs in lags.items():
        xs.sort()
        n = len(xs)
        assert got[b].rows == n
        for q, v in [(0.5, got[b].p50_ms), (0.95, got[b].p95_ms), (0.99, got[b].p99_ms)]:
            lo = sum(1 for x in xs if x < v - 1e-6)
            hi = sum(1 for x in xs if x <= v + 1e-6)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (b, q, v, lo, hi, n)
