"""Decode envelopes into typed records, or divert them as dead letters.

Each record is parsed once; the typed columns and the verdict come from the
same projection, so decoding and dead-lettering are two filters over one
scan with no shuffle. Callers decide where copies of a record collapse: the
correlation collapses them inside its own exchange, the reports right after
the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlink.functions import codec

VALID = "valid"
NULL_VALUE = "null_value"
MALFORMED = "malformed_json"
UNKNOWN_STATUS = "unknown_status"

REQUEST_FIELDS = ["eventTime", "paymentUID", "correlationId", "payload"]
RESPONSE_FIELDS = ["bookingRequestId", "status", "payload"]


def _rec_prefix() -> list:
    return [codec.text_of(F.col("key")).alias("rec_key"),
            F.col("partition").alias("rec_partition"),
            F.col("offset").alias("rec_offset"),
            codec.epoch_ms(F.col("timestamp")).alias("rec_ts")]


def _judged_once(fields: DataFrame) -> DataFrame:
    """``_outcome`` as ``outcome`` from a one-row generator, so that a filter on it doesn't read all fields a second time."""
    return fields.select("*", F.inline(F.array(F.struct(F.col("_outcome").alias("outcome"))))).drop("_outcome")


def classify_requests(env: DataFrame, keep_envelope: bool = True, value: Column | None = None) -> DataFrame:
    """Envelope plus typed posting-request fields and ``outcome`` (valid or a dead-letter reason).

    ``value`` replaces the record value as the JSON to decode (the store
    changelog keeps the request after an 8-byte prefix).
    """
    raw = F.col("value") if value is None else value
    staged = codec.with_parsed_value(env, raw)
    v = F.col("_v")
    p = codec.value_verdict(raw, v)
    staged = staged.select("*", p["is_null_value"].alias("_null"), p["is_object"].alias("_obj"))
    et, et_ok = codec.epoch_field(v, "eventTime")
    pay_uid, uid_ok = codec.string_field(v, "paymentUID")
    corr, corr_ok = codec.string_field(v, "correlationId")
    payload, pay_ok = codec.string_field(v, "payload")
    outcome = (F.when(F.col("_null"), F.lit(NULL_VALUE))
               .when(~F.col("_obj") | ~(et_ok & uid_ok & corr_ok & pay_ok), F.lit(MALFORMED))
               .otherwise(F.lit(VALID)))
    keep = list(env.columns) if keep_envelope else []
    fields = staged.select(*keep, *_rec_prefix(), et.alias("eventTime"), pay_uid.alias("paymentUID"),
                           corr.alias("correlationId"), payload.alias("payload"), outcome.alias("_outcome"))
    return _judged_once(fields)


def classify_responses(env: DataFrame, keep_envelope: bool = True) -> DataFrame:
    """Envelope plus typed booking-response fields and ``outcome``."""
    staged = codec.with_parsed_value(env, F.col("value"))
    v = F.col("_v")
    p = codec.value_verdict(F.col("value"), v)
    staged = staged.select("*", p["is_null_value"].alias("_null"), p["is_object"].alias("_obj"))
    bid, bid_ok = codec.string_field(v, "bookingRequestId")
    payload, pay_ok = codec.string_field(v, "payload")
    status, status_ok = codec.status_field(v, "status")
    outcome = (F.when(F.col("_null"), F.lit(NULL_VALUE))
               .when(~F.col("_obj") | ~(bid_ok & pay_ok), F.lit(MALFORMED))
               .when(~status_ok, F.lit(UNKNOWN_STATUS))
               .otherwise(F.lit(VALID)))
    keep = list(env.columns) if keep_envelope else []
    fields = staged.select(*keep, *_rec_prefix(), bid.alias("bookingRequestId"), status.alias("status"),
                           payload.alias("payload"), outcome.alias("_outcome"))
    return _judged_once(fields)


def typed(classified: DataFrame, fields: list[str], extra: list[str] | None = None) -> DataFrame:
    """The decodable rows as ``rec_*`` columns and the record's fields."""
    return (classified.filter(F.col("outcome") == VALID)
            .select("rec_key", "rec_partition", "rec_offset", "rec_ts", *(extra or []), *fields))


def decode_requests(env: DataFrame) -> DataFrame:
    """Typed posting requests of the records that decode (copies not collapsed here)."""
    return typed(classify_requests(env), REQUEST_FIELDS)


def decode_responses(env: DataFrame) -> DataFrame:
    """Typed booking responses of the records that decode, status checked."""
    return typed(classify_responses(env), RESPONSE_FIELDS)


def dead_letters(classified: DataFrame) -> DataFrame:
    """Records that do not decode: coordinates, original bytes and the first reason that applies."""
    return (classified.filter(F.col("outcome") != VALID)
            .select("topic", "partition", "offset", "timestamp", "key", "value",
                    F.col("outcome").alias("reason")))
