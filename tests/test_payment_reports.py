"""Reports on payments and on the pending store against plain-Python versions."""

from collections import defaultdict

import pytest

from ledgerlink.plans import batch
from tests.helpers import _text, distinct_records, valid_requests, valid_responses
from tests.rules_decoder import decode_response

#: Unicode white space, and the zero-width space.
BLANKS = "".join(map(chr, [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200C), 0x2028, 0x2029, 0x202F,
                           0x205F, 0x3000]))


def _booking_id(request):
    return ("null" if request["paymentUID"] is None else request["paymentUID"]) + "-b"


def _in_order(folder):
    """(time, side, partition, offset, booking id, record) of every valid record with a booking id."""
    records = [(r["rec_ts"], 0, r["rec_partition"], r["rec_offset"], _booking_id(r), r) for r in valid_requests(folder)]
    records += [(r["rec_ts"], 1, r["rec_partition"], r["rec_offset"], r["rec_key"], r) for r in valid_responses(folder)]
    return sorted(records, key=lambda r: r[:4])


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_payment_outcomes(spark, folder):
    def payment(uid):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in (uid or "").strip(BLANKS))

    asked, answers, slot = defaultdict(list), defaultdict(list), {}
    for ts, side, _, _, key, r in _in_order(folder):
        if side == 0:
            slot[key] = r
            asked[payment(r["paymentUID"])].append(r)
        elif slot.get(key) and key is not None:
            q = slot.pop(key)
            answers[payment(q["paymentUID"])].append((q["correlationId"], r["status"], ts))
    want = set()
    for p, reqs in asked.items():
        if p:
            of = [[a for a in answers[p] if a[1] == status] for status in ("SUCCESS", "FAIL", None)]
            open_ids = {r["correlationId"] for r in reqs} - {a[0] for a in answers[p]} - {None}
            want.add((p, len({r["paymentUID"] for r in reqs}), len(reqs), *map(len, of),
                      min(r["rec_ts"] for r in reqs), min((a[2] for a in of[0]), default=None), len(open_ids)))
    got = [tuple(r) for r in batch.payment_outcomes(spark, folder).collect()]
    assert len(got) == len(want) > 0 and set(got) == want


def test_pending_by_hour(spark, folder):
    hours, slot = {}, set()
    records = _in_order(folder)
    for i, (ts, side, _, _, key, _) in enumerate(records):
        h = hours.setdefault(ts // 3_600_000, [0, 0, 0, 0, 0])
        if side == 0:
            h[0] += 1
            h[2] += key in slot
            slot.add(key)
        elif key in slot:
            h[1] += 1
            slot.remove(key)
        h[3] = len(slot)
        if i + 1 == len(records) or records[i + 1][0] != ts:
            h[4] = max(h[4], len(slot))
    got = batch.pending_by_hour(spark, folder).selectExpr(
        "unix_millis(hour) div 3600000 as hour", "stored", "confirmed", "overwritten", "pending", "peak").collect()
    assert sorted(map(tuple, got)) == sorted((k, *v) for k, v in hours.items())


def test_choose_request_timeout(spark, folder):
    records, want = _in_order(folder), []
    waits = sorted(r.latency_ms for r in batch.response_latency(spark, folder).select("latency_ms").collect())
    timeouts = [0, 1_000, waits[len(waits) // 2], waits[len(waits) // 2] - 1, 86_400_000, 10 ** 12]
    for timeout in timeouts:
        n, slot, peak = dict.fromkeys(("confirmed", "overwritten", "timed_out", "lost"), 0), {}, 0
        for i, (ts, side, _, _, key, _) in enumerate(records):
            asked = slot.pop(key, None) if key is not None else None
            if asked is not None:
                late = ts - asked > timeout
                n["timed_out" if late else "confirmed" if side else "overwritten"] += 1
                n["lost"] += late and side
            if side == 0:
                slot[key] = ts
            if i + 1 == len(records) or records[i + 1][0] != ts:
                peak = max(peak, sum(ts - t <= timeout for t in slot.values()))
        left = sum(records[-1][0] - t <= timeout for t in slot.values())
        want.append((timeout, n["confirmed"], n["overwritten"], n["timed_out"] + len(slot) - left, left, n["lost"], peak))
    got = batch.choose_request_timeout(spark, folder, timeouts + timeouts[:1])
    assert sorted(map(tuple, got.collect())) == sorted(set(want))


def test_unreadable_answers(spark, folder):
    ends, slot, want = {}, {}, set()
    records = _in_order(folder)
    for k, v, p, o, ts in distinct_records(folder, "booking_response_log"):
        outcome = decode_response(v)[0]
        if outcome != "valid" and k is not None:
            records.append((ts, 1, p, o, _text(k), outcome))
    found = []
    for ts, side, p, o, key, r in sorted(records, key=lambda r: r[:4]):
        if side == 0:
            if key in slot:
                ends[slot[key]["rec_partition"], slot[key]["rec_offset"]] = "overwritten"
            slot[key] = r
        elif isinstance(r, str):
            if key in slot:
                found.append((key, p, o, ts, r, slot[key]))
        elif key in slot:
            q = slot.pop(key)
            ends[q["rec_partition"], q["rec_offset"]] = "confirmed"
    for key, p, o, ts, reason, q in found:
        at = q["rec_partition"], q["rec_offset"]
        want.add((key, p, o, ts, reason, *at, q["rec_ts"], q["paymentUID"], q["correlationId"], ends.get(at, "pending")))
    got = [tuple(r) for r in batch.unreadable_answers(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want
