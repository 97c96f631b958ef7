"""The bucketed ordered scans against plain running computations on random rows with a
hot key, ties in the order and empty buckets between rows."""

from hypothesis import given, settings
from hypothesis import strategies as st

from tidewater.operators.scans import with_previous, with_run_numbers, with_running_max, with_running_sum

row = st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]), st.integers(0, 40), st.integers(0, 2))


def prepared(spark, rows):
    # (key, position, value): position orders the rows; bucket = position // 8.
    data = [(k, p * 10 + i % 10, v, (p * 10 + i % 10) // 80) for i, (k, p, v) in enumerate(rows)]
    return data, spark.createDataFrame(data, "k string, pos long, v long, bucket long")


@settings(max_examples=12, deadline=None)
@given(st.lists(row, min_size=1, max_size=60, unique_by=lambda r: (r[0], r[1])))
def test_scans_match_running_computations(spark, rows):
    data, df = prepared(spark, rows)
    by_key = {}
    for k, pos, v, _ in sorted(data, key=lambda r: (r[0], r[1])):
        by_key.setdefault(k, []).append((pos, v))
    want_max, want_sum, want_prev, want_run = {}, {}, {}, {}
    for k, items in by_key.items():
        best, total, prev, run = None, 0, None, 0
        for i, (pos, v) in enumerate(items):
            want_max[(k, pos)] = best
            total += v
            want_sum[(k, pos)] = total
            want_prev[(k, pos)] = prev
            run += 1 if i == 0 or v != prev else 0
            want_run[(k, pos)] = run
            best = v if best is None else max(best, v)
            prev = v
    got = {(r.k, r.pos): r.m for r in with_running_max(df, ["k"], "bucket", ["pos"], "v", "m").collect()}
    assert got == want_max
    got = {(r.k, r.pos): r.s for r in with_running_sum(df, ["k"], "bucket", ["pos"], "v", "s").collect()}
    assert got == want_sum
    got = {(r.k, r.pos): (r.p.v if r.p is not None else None)
           for r in with_previous(df, ["k"], "bucket", ["pos"], ["v"], "p").collect()}
    assert got == want_prev
    got = {(r.k, r.pos): r.n for r in with_run_numbers(df, ["k"], "bucket", ["pos"], ["v"], "n").collect()}
    assert got == want_run
