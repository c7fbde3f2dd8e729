"""Streaming jobs resume from saved progress and end equal to their batch versions."""

from datetime import date

import pyarrow.parquet as pq

from churnscope.operators import history
from churnscope.sources import tables
from churnscope.streaming import trend_stream


def _stage(table, folder, parts):
    """Split a table into arrival files, in stored order."""
    n = table.num_rows
    step = (n + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{folder}/part-{i:03d}.parquet")


def test_trend_stream_with_late_rows_equals_batch(spark, small_tables, scratch_dir):
    import os
    src = f"{scratch_dir}/history"
    os.makedirs(src)
    table = pq.read_table(f"{small_tables}/account_history.parquet")
    _stage(table, src, 4)
    updates, ck = f"{scratch_dir}/updates", f"{scratch_dir}/ck"
    q = trend_stream.start_trend_stream(spark, src, updates, ck, max_files_per_trigger=3)
    q.awaitTermination()
    # restart: replays nothing, still consistent
    q = trend_stream.start_trend_stream(spark, src, updates, ck, max_files_per_trigger=3)
    q.awaitTermination()
    got = trend_stream.current_trend(spark, updates).collect()
    want = history.monthly_trend(tables.account_history(spark, small_tables), as_of=date(2026, 7, 1)).collect()
    assert len(got) == len(want)
    key = lambda r: (r["month"], r["segment"] or "")
    for a, b in zip(sorted(got, key=key), sorted(want, key=key)):
        assert (a["month"], a["segment"], a["at_risk_count"], a["total_customers"]) == \
            (b["month"], b["segment"], b["at_risk_count"], b["total_customers"])
        for c in ["avg_frustration", "prev_month_frustration"]:
            assert (a[c] is None) == (b[c] is None)
            if a[c] is not None:
                assert abs(a[c] - b[c]) < 1e-9
