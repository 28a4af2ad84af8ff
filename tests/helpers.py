"""Shared helpers: plain-Python views of the exported logs for brute-force checks."""

from __future__ import annotations

import os

import duckdb

from tests.rules_decoder import decode_request, decode_response


def distinct_records(tables_dir: str, table: str):
    """(key, value, partition, offset, epoch ms) of each distinct record, read with DuckDB."""
    path = os.path.join(tables_dir, f"{table}.parquet")
    return duckdb.sql(
        f"SELECT DISTINCT ON (topic, partition, \"offset\") key, value, partition, \"offset\", "
        f"epoch_us(timestamp) // 1000 FROM '{path}'").fetchall()


def _text(b):
    return None if b is None else bytes(b).decode("utf-8", "surrogateescape")


def valid_requests(tables_dir: str):
    out = []
    for k, v, p, o, ts in distinct_records(tables_dir, "posting_request_log"):
        outcome, f = decode_request(v)
        if outcome == "valid":
            out.append(dict(rec_key=_text(k), rec_partition=p, rec_offset=o, rec_ts=ts, eventTime=f[0],
                            paymentUID=f[1], correlationId=f[2], payload=f[3]))
    return out


def valid_responses(tables_dir: str):
    out = []
    for k, v, p, o, ts in distinct_records(tables_dir, "booking_response_log"):
        outcome, f = decode_response(v)
        if outcome == "valid":
            out.append(dict(rec_key=_text(k), rec_partition=p, rec_offset=o, rec_ts=ts, bookingRequestId=f[0],
                            status=f[1], payload=f[2]))
    return out
