"""Dead letters sent again, against a sequential version."""

import json

from pyspark.sql import functions as F

from ledgerlink.plans import redrive


def settle_in_order(dead, pending):
    """(outcome, status, payment id) of each dead letter, applied one after the other."""
    waiting, out = {r.booking_id: r for r in pending}, {}
    for d in sorted(dead, key=lambda d: (d.ts, d.partition, d.offset)):
        status = json.loads(bytes(d.value)).get("status") if d.reason == "unknown_status" else None
        word = status.strip().upper() if isinstance(status, str) and status.isascii() else None
        if word not in ("SUCCESS", "FAIL"):
            out[d.partition, d.offset] = ("not_repaired", None, None)
            continue
        asked = waiting.get(None if d.key is None else bytes(d.key).decode())
        if asked is None or asked.rec_ts > d.ts:
            out[d.partition, d.offset] = ("orphan", word, None)
        else:
            del waiting[asked.booking_id]
            out[d.partition, d.offset] = ("confirmed", word, asked.paymentUID)
    return out


def outcomes(rows):
    return {(r.rec_partition, r.rec_offset): (r.outcome, r.status, r.rec_key) for r in rows}


def test_white_space_case_order_and_later_runs(spark, tmp_path):
    # Made-up responses: (booking id, offset, time, status as JSON).
    sent = [("a-b", 1, 5, '"success"'), ("a-b", 2, 10, '"\\u00a0Fail\\u2003\\n"'), ("a-b", 3, 11, '"SUCCESS "'),
            ("b-b", 4, 9, '"suc cess"'), ("b-b", 5, 9, "7"), (None, 6, 9, '"fail"'), ("b-b", 7, 9, '"\\u017fuccess"')]

    def letters(rows):
        return spark.createDataFrame([(k, '{"status": %s}' % s, "t", 0, o, ts) for k, o, ts, s in rows],
                                     "key string, value string, topic string, partition int, offset long, ms long").select(
            F.encode("key", "UTF-8").alias("key"), F.encode("value", "UTF-8").alias("value"), "topic", "partition",
            "offset", F.timestamp_millis("ms").alias("timestamp"), F.lit("unknown_status").alias("reason"))

    pending = spark.createDataFrame([("a-b", 0, 70, 8, "a", "x"), ("b-b", 0, 71, 8, "b", "y")],
                                    "booking_id string, rec_partition int, rec_offset long, rec_ts long, paymentUID string, "
                                    "correlationId string")
    found = outcomes(redrive.redrive(letters(sent), pending, str(tmp_path)).collect())
    assert found == {(0, 1): ("orphan", "SUCCESS", None), (0, 2): ("confirmed", "FAIL", "a"), (0, 3): ("orphan", "SUCCESS", None),
                     (0, 4): ("not_repaired", None, None), (0, 5): ("not_repaired", None, None), (0, 6): ("orphan", "FAIL", None),
                     (0, 7): ("not_repaired", None, None)}
    more = [("a-b", 8, 12, '"fail"'), ("b-b", 9, 12, '"fail"')]
    later = outcomes(redrive.redrive(letters(sent + more), pending, str(tmp_path)).collect())
    assert later == found | {(0, 8): ("orphan", "FAIL", None), (0, 9): ("confirmed", "FAIL", "b")}
