"""The distributed correlation walk against a sequential model of the rules."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlink.operators import correlate
from ledgerlink.plans import batch, inputs
from tests.helpers import valid_requests, valid_responses
from tests.sequential_model import correlate as model

REQ_SCHEMA = ("rec_key string, rec_partition int, rec_offset bigint, rec_ts bigint, eventTime bigint, "
              "paymentUID string, correlationId string, payload string")
RESP_SCHEMA = ("rec_key string, rec_partition int, rec_offset bigint, rec_ts bigint, bookingRequestId string, "
               "status string, payload string")


def _frames(spark, reqs, resps):
    rq = spark.createDataFrame([(r["rec_key"], r["rec_partition"], r["rec_offset"], r["rec_ts"], r.get("eventTime", 0),
                                 r["paymentUID"], r["correlationId"], r.get("payload")) for r in reqs], REQ_SCHEMA)
    rs = spark.createDataFrame([(r["rec_key"], r["rec_partition"], r["rec_offset"], r["rec_ts"],
                                 r.get("bookingRequestId"), r["status"], r.get("payload")) for r in resps], RESP_SCHEMA)
    return rq.withColumn("topic", F.lit("q")), rs.withColumn("topic", F.lit("s"))


def _compare(w, m):
    pairs = {(r.req_partition, r.req_offset, r.resp_partition, r.resp_offset, r.correlationId, r.status)
             for r in correlate.pairs(w).collect()}
    assert pairs == {(p["req"]["rec_partition"], p["req"]["rec_offset"], p["resp"]["rec_partition"],
                      p["resp"]["rec_offset"], p["req"]["correlationId"], p["resp"]["status"]) for p in m["pairs"]}
    orph = {(r.rec_partition, r.rec_offset, r.reason) for r in correlate.orphans(w).collect()}
    assert orph == {(o["rec_partition"], o["rec_offset"], o["reason"]) for o in m["orphans"]}
    pend = {(r.booking_id, r.rec_partition, r.rec_offset) for r in correlate.pending(w).collect()}
    assert pend == {(p["booking_id"], p["rec_partition"], p["rec_offset"]) for p in m["pending"]}
    over = {(r.rec_partition, r.rec_offset, r.by_partition, r.by_offset) for r in correlate.overwritten(w).collect()}
    assert over == {(o["rec_partition"], o["rec_offset"], o["by_partition"], o["by_offset"]) for o in m["overwritten"]}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("border_every", [None, 3])
def test_walk_equals_sequential_model(spark, request, folder, border_every):
    d = request.getfixturevalue(folder)
    m = model(valid_requests(d), valid_responses(d))
    w = inputs.walk(spark, d, border_every=border_every)
    _compare(w, m)
    ch = {(r.booking_id, r.rec_partition, r.rec_offset, r.op, r.seq) for r in correlate.changelog(w).collect()}
    assert ch == {(c["booking_id"], c["rec_partition"], c["rec_offset"], c["op"], c["seq"]) for c in m["changes"]}


def test_laws_hold(spark, sf001):
    t = batch.correlation_totals(spark, sf001).first()
    assert t.requests == t.booking_requests == t.confirmed + t.overwritten + t.pending
    assert t.responses == t.confirmed + t.orphans
    assert t.confirmed == t.confirmed_success + t.confirmed_fail + t.confirmed_null_status
    for r in batch.correlation_by_key(spark, sf001).collect():
        assert r.requests == r.confirmed + r.overwritten + r.pending
        assert r.responses == r.confirmed + r.orphans


def _q(key, c, ts, p=0, o=None, uid="__same__"):
    return dict(rec_key=key, rec_partition=p, rec_offset=o if o is not None else ts, rec_ts=ts,
                paymentUID=key if uid == "__same__" else uid, correlationId=c)


def _s(key, ts, status="SUCCESS", p=1, o=None, body=None):
    return dict(rec_key=key, rec_partition=p, rec_offset=o if o is not None else ts, rec_ts=ts,
                bookingRequestId=body if body is not None else key, status=status)


# One booking id per case: (requests, responses, confirmed correlation ids with status, orphans, pending ids).
EDGE_CASES = [
    ([_q("a", "a", 1)], [], [], 0, ["a"]),
    ([_q("a", "a", 1)], [_s("a-b", 2, "FAIL")], [("a", "FAIL")], 0, []),
    ([_q("a", "a", 1), _q("a", "b", 2)], [_s("a-b", 3)], [("b", "SUCCESS")], 0, []),
    ([_q("a", "a", 1), _q("a", "b", 2)], [_s("a-b", 3), _s("a-b", 4)], [("b", "SUCCESS")], 1, []),
    ([_q("a", "a", 1), _q("a", "b", 3)], [_s("a-b", 2), _s("a-b", 4, "FAIL")],
     [("a", "SUCCESS"), ("b", "FAIL")], 0, []),
    ([_q("a", "a", 2)], [_s("a-b", 1)], [], 1, ["a"]),
    ([_q("a", "a", 5)], [_s("a-b", 5)], [("a", "SUCCESS")], 0, []),
    ([_q("a", "a", 1)], [_s("a-b", 1 + 365 * 86_400_000)], [("a", "SUCCESS")], 0, []),
    ([_q("a", "a", 1)], [_s("a-b", 2, body="other-b")], [("a", "SUCCESS")], 0, []),
    ([_q("a", "a", 1)], [_s("a-b", 2, status=None)], [("a", None)], 0, []),
    ([_q("a", "a", 1)], [_s(None, 2)], [], 1, ["a"]),
    ([_q("x", "a", 1, uid=None)], [_s("null-b", 2)], [("a", "SUCCESS")], 0, []),
]


@pytest.mark.parametrize("case", range(len(EDGE_CASES)))
def test_edge_cases(spark, case):
    reqs, resps, confirmed, orphans, pending = EDGE_CASES[case]
    rq, rs = _frames(spark, reqs, resps)
    w = correlate.walk(rq, rs)
    got = sorted((r.correlationId, r.status) for r in correlate.pairs(w).collect())
    assert got == sorted(confirmed, key=lambda x: (x[0], x[1] or ""))
    assert correlate.orphans(w).count() == orphans
    assert sorted(r.correlationId for r in correlate.pending(w).collect()) == pending


def test_null_payment_id_confirmation(spark):
    rq, rs = _frames(spark, [_q("x", "c", 1, uid=None)], [_s("null-b", 2)])
    from ledgerlink.operators import postings
    row = postings.project_posting_confirmation(correlate.pairs(correlate.walk(rq, rs))).first()
    assert row.rec_key is None and row.payload == "Posting complted for null" and row.correlationId == "c"


events = st.lists(st.tuples(st.sampled_from(["q", "s"]), st.integers(0, 2), st.integers(0, 6),
                            st.sampled_from(["SUCCESS", "FAIL", None])), min_size=1, max_size=12)


@settings(max_examples=25, deadline=None)
@given(events)
def test_random_sequences_equal_model(spark, evs):
    reqs, resps = [], []
    for i, (kind, key, ts, status) in enumerate(evs):
        k = f"k{key}"
        if kind == "q":
            reqs.append(_q(k, f"c{i}", ts, p=0, o=i))
        else:
            resps.append(_s(f"{k}-b", ts, status, p=1, o=i))
    rq, rs = _frames(spark, reqs, resps)
    _compare(correlate.walk(rq, rs, border_every=2), model(reqs, resps))
