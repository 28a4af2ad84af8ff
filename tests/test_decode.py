"""Decoding and dead-lettering against a plain-Python statement of the rules."""

import json

import pytest
from pyspark.sql import functions as F

from ledgerlink.operators import decode
from ledgerlink.plans import batch
from ledgerlink.schemas import ENVELOPE, REQUEST_LOG, RESPONSE_LOG
from tests.helpers import distinct_records
from tests.rules_decoder import decode_request, decode_response


def _by_coords(rows):
    return {(r[0], r[1]): tuple(r[2:]) for r in rows}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_requests_match_rules_decoder(spark, request, folder):
    d = request.getfixturevalue(folder)
    got_ok = _by_coords(batch.decode_posting_requests(spark, d).select(
        "rec_partition", "rec_offset", "eventTime", "paymentUID", "correlationId", "payload").collect())
    got_dead = _by_coords(batch.dead_letter_requests(spark, d).select("partition", "offset", "reason").collect())
    assert not set(got_ok) & set(got_dead)
    for k, v, p, o, ts in distinct_records(d, "posting_request_log"):
        outcome, fields = decode_request(v)
        if outcome == "valid":
            assert got_ok[(p, o)] == fields
        else:
            assert got_dead[(p, o)] == (outcome,)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_responses_match_rules_decoder(spark, request, folder):
    d = request.getfixturevalue(folder)
    got_ok = _by_coords(batch.decode_booking_responses(spark, d).select(
        "rec_partition", "rec_offset", "bookingRequestId", "status", "payload").collect())
    got_dead = _by_coords(batch.dead_letter_responses(spark, d).select("partition", "offset", "reason").collect())
    assert not set(got_ok) & set(got_dead)
    for k, v, p, o, ts in distinct_records(d, "booking_response_log"):
        outcome, fields = decode_response(v)
        if outcome == "valid":
            assert got_ok[(p, o)] == fields
        else:
            assert got_dead[(p, o)] == (outcome,)


# Values made up for the test, one per decoding rule.
REQUEST_CASES = [
    (None, "null_value", None),
    (b"", "null_value", None),
    (b"  \n", "null_value", None),
    (b"null", "null_value", None),
    (b"[1]", "malformed_json", None),
    (b"{'eventTime': 1}", "malformed_json", None),
    (b'{"eventTime": 1', "malformed_json", None),
    (b'\xff\xfe{"eventTime": 1}', "malformed_json", None),
    (b'{"eventTime": "12", "paymentUID": "A "}', "valid", (12, "A ", None, None)),
    (b'{"eventTime": -1.9}', "valid", (-1, None, None, None)),
    (b'{"eventTime": 1593000000000.9999999999}', "valid", (1593000000000, None, None, None)),
    (b'{"eventTime": "7.99999999999999"}', "valid", (7, None, None, None)),
    (b'{"eventTime": 2, "note": 1, "note": 2}', "valid", (2, None, None, None)),
    (b'{"paymentUID": "x"}]}', "malformed_json", None),
    (b'{"paymentUID": "x"}], [{"a": 1}', "malformed_json", None),
    (b'{"paymentUID": "x"}, {"a": 1}', "malformed_json", None),
    (b'{"paymentUID": "x"} {}', "malformed_json", None),
    (b'{"eventTime": true}', "malformed_json", None),
    (b'{"eventTime": "soon"}', "malformed_json", None),
    (b'{"payload": {"note": "x"}}', "malformed_json", None),
    (b'{"payload": "tab\\t \\u00e9 \xf0\x9f\x98\x80", "schemaVersion": 2}', "valid",
     (0, None, None, "tab\t é \U0001F600")),
    (b'{"correlationId": null, "paymentUID": "p\\u200b"}', "valid", (0, "p​", None, None)),
    (b'{"eventTime": 1} x', "malformed_json", None),
    (b'{"eventTime": 1} {"eventTime": 2}', "malformed_json", None),
    (b'{"eventTime": 1}}', "malformed_json", None),
    (b'{"eventTime": 1},', "malformed_json", None),
    (b'{"eventTime": 1}, {"eventTime": 2}', "malformed_json", None),
    (b' \t{"eventTime": 1}\r\n', "valid", (1, None, None, None)),
]


def _env(spark, values, topic="orchestrator.posting.request"):
    rows = [(b"k", v, topic, 0, i, None, 0, None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ENVELOPE).withColumn("timestamp", F.current_timestamp())


def test_request_rules_case_by_case(spark):
    got = {r["rec_offset"]: r for r in decode.classify_requests(_env(spark, [c[0] for c in REQUEST_CASES])).collect()}
    for i, (value, outcome, fields) in enumerate(REQUEST_CASES):
        assert got[i]["outcome"] == outcome, value
        assert decode_request(value)[0] == outcome, value
        if fields is not None:
            assert (got[i]["eventTime"], got[i]["paymentUID"], got[i]["correlationId"], got[i]["payload"]) == fields


RESPONSE_CASES = [
    (b'{"bookingRequestId": "a-b", "status": "SUCCESS", "payload": "ok"}', "valid", "SUCCESS"),
    (b'{"status": "FAIL"}', "valid", "FAIL"),
    (b'{"status": 0}', "valid", "SUCCESS"),
    (b'{"status": 1}', "valid", "FAIL"),
    (b'{"status": null}', "valid", None),
    (b'{"payload": "no status"}', "valid", None),
    (b'{"status": "success"}', "unknown_status", None),
    (b'{"status": " SUCCESS"}', "unknown_status", None),
    (b'{"status": "PENDING"}', "unknown_status", None),
    (b'{"status": 2}', "unknown_status", None),
    (b'{"status": "UNKNOWN", "payload": {"x": 1}}', "malformed_json", None),
    (b"null", "null_value", None),
]


def test_response_rules_case_by_case(spark):
    env = _env(spark, [c[0] for c in RESPONSE_CASES], "booking.posting.response")
    got = {r["rec_offset"]: r for r in decode.classify_responses(env).collect()}
    for i, (value, outcome, status) in enumerate(RESPONSE_CASES):
        assert got[i]["outcome"] == outcome, value
        assert decode_response(value)[0] == outcome, value
        if outcome == "valid":
            assert got[i]["status"] == status


def test_encoded_values_decode_back(spark, sf0001):
    enc = batch.encode_booking_requests(spark, sf0001).join(
        batch.project_booking_request(spark, sf0001), ["rec_partition", "rec_offset"]).collect()
    assert enc
    for r in enc:
        obj = json.loads(bytes(r["value"]).decode("utf-8"))
        assert list(obj) == ["bookingRequestId", "payload"]
        assert obj == {"bookingRequestId": r["bookingRequestId"], "payload": r["payload"]}
        assert bytes(r["key"]).decode("utf-8") == r["rec_key"]


def test_a_filter_on_the_verdict_reads_no_field_twice(spark, sf0001):
    for classify, table in ((decode.classify_requests, REQUEST_LOG), (decode.classify_responses, RESPONSE_LOG)):
        every = classify(spark.read.schema(ENVELOPE).parquet(f"{sf0001}/{table}.parquet"))
        reads = [df._jdf.queryExecution().optimizedPlan().toString().lower().count("schema")
                 for df in (every, every.filter(F.col("outcome") == decode.VALID))]
        assert 0 < reads[1] <= reads[0]
