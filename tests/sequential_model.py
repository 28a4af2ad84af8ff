"""A sequential statement of the correlation rules: records of each booking id
applied one at a time to a single pending slot. Used as the brute-force check
of the distributed walk."""

from __future__ import annotations

from collections import defaultdict


def correlate(requests, responses, restored=()):
    """requests: dicts with rec_partition, rec_offset, rec_ts, paymentUID, correlationId, ...;
    responses: dicts with rec_key, rec_partition, rec_offset, rec_ts, status, ...;
    restored: dicts with booking_id and request fields, pending before every record.

    Returns dict with pairs, orphans, pending, overwritten, changes (lists of dicts).
    """
    events = defaultdict(list)
    for r in restored:
        events[r["booking_id"]].append(((-(2 ** 63), 0, r["rec_partition"], r["rec_offset"]), "q", dict(r, restored=True)))
    for q in requests:
        bid = (q["paymentUID"] if q["paymentUID"] is not None else "null") + "-b"
        events[bid].append(((q["rec_ts"], 0, q["rec_partition"], q["rec_offset"]), "q", dict(q, restored=False)))
    orphans = []
    for s in responses:
        if s["rec_key"] is None:
            orphans.append(dict(s, reason="null_key"))
            continue
        events[s["rec_key"]].append(((s["rec_ts"], 1, s["rec_partition"], s["rec_offset"]), "s", s))
    pairs, pending, overwritten, changes = [], [], [], []
    for bid, evs in events.items():
        evs.sort(key=lambda e: e[0])
        slot = None
        seq = 0
        for _, kind, rec in evs:
            if kind == "q":
                if slot is not None:
                    overwritten.append(dict(slot, booking_id=bid, by_partition=rec["rec_partition"],
                                            by_offset=rec["rec_offset"]))
                slot = rec
                seq += 1
                changes.append(dict(rec, booking_id=bid, op="upsert", seq=seq))
            else:
                if slot is None:
                    orphans.append(dict(rec, reason="nothing_pending"))
                else:
                    pairs.append({"booking_id": bid, "req": slot, "resp": rec})
                    slot = None
                    seq += 1
                    changes.append(dict(rec, booking_id=bid, op="delete", seq=seq))
        if slot is not None:
            pending.append(dict(slot, booking_id=bid))
    return {"pairs": pairs, "orphans": orphans, "pending": pending, "overwritten": overwritten,
            "changes": changes}
