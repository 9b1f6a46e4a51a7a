"""Delivery reports built on triage, against plain-Python triage of every envelope."""

from collections import Counter, defaultdict

from tripleloom import jobs
from tripleloom.sources.tables import read_table

from brute import triage


def triaged(spark, folder):
    ev = read_table(spark, folder, "upload_events").collect()
    return [(r, *triage(r.body)) for r in ev]


def test_top_uploaded_objects(spark, sf001):
    rows = [(r, uri) for r, disp, _, uri in triaged(spark, sf001) if disp == "accepted"]
    per_uri = Counter(uri for _, uri in rows)
    msgs = defaultdict(set)
    for r, uri in rows:
        msgs[uri].add(r.message_id)
    ranked = sorted(per_uri.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    want = [(i + 1, u, n, len(msgs[u]), round(n / len(rows), 9)) for i, (u, n) in enumerate(ranked)]
    got = [(r.rank, r.document_uri, r.deliveries, r.distinct_messages, round(r.share, 9))
           for r in jobs.top_uploaded_objects(spark, sf001).orderBy("rank").collect()]
    assert got == want


def test_replay_dead_letters(spark, odd):
    by_msg = defaultdict(list)
    for r, disp, reason, _ in triaged(spark, odd):
        by_msg[r.message_id].append((r, disp, reason))
    want = {}
    for mid, items in by_msg.items():
        disps = {d for _, d, _ in items}
        if "failed" in disps and "accepted" not in disps:
            latest = max(items, key=lambda x: (x[0].received_at, x[0].delivery_attempt))
            want[mid] = (len(items), latest[2], latest[0].body, len(items) < 5)
    got = {r.message_id: (r.deliveries, r.reason, r.body, r.replayable)
           for r in jobs.replay_dead_letters(spark, odd).collect()}
    assert set(got) == set(want)
    for mid, w in want.items():
        # The latest row decides reason and body; ties of time and attempt may pick either equal row.
        assert got[mid][0] == w[0] and got[mid][3] == w[3]
        latest_rows = [x for x in by_msg[mid]
                       if (x[0].received_at, x[0].delivery_attempt)
                       == max((y[0].received_at, y[0].delivery_attempt) for y in by_msg[mid])]
        assert (got[mid][1], got[mid][2]) in {(x[2], x[0].body) for x in latest_rows}
