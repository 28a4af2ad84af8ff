"""The history of the pending store, and restores to points in time, against stores replayed change by change."""

import pytest
from pyspark.sql import functions as F

from ledgerlink.operators import changelog
from ledgerlink.plans import batch, inputs
from ledgerlink.streaming import history


def replay(rows, as_of):
    """The store after the changes up to ``as_of``, applied one after the other."""
    rows = [r for r in rows if r.rec_ts <= as_of]
    partitions = {}
    for r in rows:
        partitions.setdefault(r.rec_key, set()).add(r.rec_partition)
    store = {}
    for r in sorted(rows, key=lambda r: (r.rec_offset,) if len(partitions[r.rec_key]) == 1
                    else (r.rec_ts, r.rec_partition, r.rec_offset)):
        store[r.rec_key] = r if r.op == changelog.UPSERT else None
    return {(k, r.rec_partition, r.rec_offset) for k, r in store.items() if r}


def test_restores_to_points_in_time(spark, sf001):
    rows = inputs.store_changelog(spark, sf001).collect()
    times = sorted(r.rec_ts for r in rows)
    for as_of in (times[0] - 1, times[0], *times[len(times) // 4::len(times) // 3], times[-1]):
        found = batch.restore_pending(spark, sf001, as_of).select("booking_id", "rec_partition", "rec_offset").collect()
        assert {tuple(r) for r in found} == replay(rows, as_of) and len(found) == len({r.booking_id for r in found})


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_history_holds_the_store_of_any_time(spark, request, tables, tmp_path):
    tables_dir = request.getfixturevalue(tables)
    kept = history.pending_store_history(spark, tables_dir, str(tmp_path)).cache()
    at = ["booking_id", "rec_partition", "rec_offset", "rec_ts", "paymentUID", "correlationId"]
    rows = lambda df: sorted(df.select(*at).collect(), key=str)
    assert rows(kept.filter("until_ts is null")) == rows(batch.merge_pending_table(spark, tables_dir))

    # Every change in order: the changelog first, then requests and what took them out.
    walk = batch.resumed_walk(spark, tables_dir)
    live = batch.correlate.changelog(walk).select("booking_id", "op", "rec_partition", "rec_offset", "rec_ts", "seq").collect()
    scan = inputs.store_changelog(spark, tables_dir).collect()
    spread = {k for k in {r.rec_key for r in scan} if len({r.rec_partition for r in scan if r.rec_key == k}) > 1} \
        if len(scan) < 2000 else set()
    changes = [(r.rec_key, (0, r.rec_ts if r.rec_key in spread else r.rec_offset, r.rec_partition, r.rec_offset), r.op, r)
               for r in scan] + [(r.booking_id, (1, r.seq, 0, 0), r.op, r) for r in live]
    times = sorted(c[3].rec_ts for c in changes)
    entries = kept.collect()
    for as_of in times[::max(1, len(times) // 7)]:
        store = {}
        for key, _, op, r in sorted((c for c in changes if c[3].rec_ts <= as_of), key=lambda c: c[:2]):
            store[key] = (r.rec_partition, r.rec_offset) if op == changelog.UPSERT else None
        found = [r for r in entries if r.rec_ts <= as_of and (r.until_ts is None or r.until_ts > as_of)]
        assert {r.booking_id: (r.rec_partition, r.rec_offset) for r in found} == {k: v for k, v in store.items() if v}
        assert len(found) == history.pending_at(kept, as_of).select(F.count_distinct("booking_id")).first()[0]
