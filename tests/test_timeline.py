"""Chunked timelines against brute force, with one hot key spread over many chunks."""

import datetime as dt
import random

from repolook.operators import timeline


def _events(seed=5, n=1500):
    # Made-up traffic: key 1 is hot (most rows); times fall within three hours, many on chunk edges.
    rng = random.Random(seed)
    base = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    out = []
    for i in range(n):
        key = 1 if rng.random() < 0.7 else rng.randint(2, 4)
        if rng.random() < 0.2:
            sec = rng.choice([600, 1200, 1800, 2400]) + rng.choice([-3, -1, 0, 1, 2])
        else:
            sec = rng.uniform(0, 3 * 3600)
        out.append((i, key, base + dt.timedelta(seconds=sec), rng.random() < 0.4))
    return out


def test_latest_before_and_next_after(spark):
    rows = _events()
    df = spark.createDataFrame(rows, "id long, k long, t timestamp, is_probe boolean")
    got = {r.id: (r.event_id, r.event_t) for r in
           timeline.latest_before(df, ["k"], "is_probe", 60, chunk_s=600).collect()}
    nxt = {r.id: r.event_t for r in timeline.next_after(df, ["k"], "is_probe", 5, chunk_s=600).collect()}
    for i, k, t, probe in rows:
        if not probe:
            continue
        cands = [(tt, j) for j, kk, tt, p in rows if kk == k and not p and t - dt.timedelta(seconds=60) <= tt <= t]
        want = max(cands) if cands else None
        assert got[i][0] == (want[1] if want else None)
        later = [tt for j, kk, tt, p in rows if kk == k and not p and t < tt <= t + dt.timedelta(seconds=5)]
        want_t = min(later) if later else None
        assert (nxt[i] is None) == (want_t is None)
        if want_t is not None:
            assert abs(nxt[i].timestamp() - want_t.timestamp()) < 1e-6


def test_sessions_merge_across_chunks(spark):
    rows = _events(seed=9, n=800)
    df = spark.createDataFrame([(k, t) for _, k, t, _ in rows], "k long, t timestamp")
    pieces = timeline.local_sessions(df, ["k"], 300, chunk_s=600)
    got = sorted((r.k, r.session_start.timestamp(), r.session_end.timestamp(), r.n)
                 for r in timeline.merge_sessions(pieces, ["k"], 300).collect())
    want = []
    for key in sorted({k for _, k, _, _ in rows}):
        ts = sorted(t.timestamp() for _, k, t, _ in rows if k == key)
        start = prev = ts[0]
        n = 1
        for x in ts[1:]:
            if x - prev > 300:
                want.append((key, start, prev, n))
                start, n = x, 0
            prev = x
            n += 1
        want.append((key, start, prev, n))
    assert len(got) == len(want)
    for g, w in zip(got, sorted(want)):
        assert g[0] == w[0] and g[3] == w[3]
        assert abs(g[1] - w[1]) < 1e-6 and abs(g[2] - w[2]) < 1e-6
