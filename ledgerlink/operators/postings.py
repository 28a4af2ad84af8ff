"""Projections of the posting flow: re-keying, booking requests, confirmations, the stand-in booking service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlink.functions import codec
from ledgerlink.schemas import (BOOKING_REQUEST_PREFIX, CONFIRMATION_PREFIX,
                                STATUS_NAMES, STUB_PAYLOAD)

REQUEST_COLUMNS = ["rec_key", "rec_partition", "rec_offset", "rec_ts", "eventTime", "paymentUID",
                   "correlationId", "payload"]


def rekey_by_booking_id(requests: DataFrame) -> DataFrame:
    """Replace each request's record key by its booking id (paymentUID + -b, null-b for none)."""
    return requests.withColumn("rec_key", codec.booking_id_of(F.col("paymentUID")))


TOPIC_PARTITION = "topic_partition"
WRITERS = 4


def repartition_by_key(rekeyed: DataFrame, folder: str, partitions: int) -> DataFrame:
    """Write re-keyed requests into ``partitions`` topic partitions by booking id; read them back.

    The written folder plays the role of the intermediate repartition topic:
    each booking id hashes to one ``topic_partition=<n>`` directory, as a
    Kafka producer's partitioner would place it. Rows are shuffled by directory
    and one of ``WRITERS`` salts, so a directory gets at most that many files a
    run and a busy booking id is still written by several tasks. Rows and their
    source coordinates are unchanged.
    """
    placed = rekeyed.withColumn(TOPIC_PARTITION, F.pmod(F.hash(F.col("rec_key")), F.lit(partitions)))
    salt = F.pmod(F.xxhash64("rec_partition", "rec_offset"), F.lit(WRITERS))
    placed.repartition(TOPIC_PARTITION, salt).write.mode("append").partitionBy(TOPIC_PARTITION).parquet(folder)
    return rekeyed.sparkSession.read.schema(placed.schema).parquet(folder)


def project_booking_request(requests: DataFrame, extra: list[str] = ()) -> DataFrame:
    """One booking request per posting request, repeats included; ``extra`` columns ride along."""
    bid = codec.booking_id_of(F.col("paymentUID"))
    return requests.select("rec_partition", "rec_offset", bid.alias("rec_key"), bid.alias("bookingRequestId"),
                           F.concat(F.lit(BOOKING_REQUEST_PREFIX), codec.text_or_null(F.col("paymentUID")))
                           .alias("payload"), *extra)


def stamp_event_time(df: DataFrame, clock: Column | None = None, name: str = "eventTime") -> DataFrame:
    """Set the event time of newly built records from ``clock`` (epoch ms), the current time by default."""
    return df.withColumn(name, codec.now_ms() if clock is None else clock)


def project_posting_confirmation(pairs: DataFrame, clock: Column | None = None, extra: list[str] = ()) -> DataFrame:
    """The confirmation of each matched pair, keyed by payment id, placed at the response's coordinates.

    ``clock`` may refer to the pair's columns (``resp_ts``, ``req_ts``).
    """
    out = stamp_event_time(pairs, clock).select(
        F.col("resp_partition").alias("rec_partition"), F.col("resp_offset").alias("rec_offset"),
        F.col("paymentUID").alias("rec_key"), "eventTime", "correlationId",
        F.concat(F.lit(CONFIRMATION_PREFIX), codec.text_or_null(F.col("paymentUID"))).alias("payload"),
        "status", *extra)
    return out


def respond_to_bookings(booking_requests: DataFrame, extra: list[str] = ()) -> DataFrame:
    """The stand-in booking service: a SUCCESS response to each booking request, keyed by the id in its body."""
    return booking_requests.select("rec_partition", "rec_offset", F.col("bookingRequestId").alias("rec_key"),
                                   "bookingRequestId", F.lit(STATUS_NAMES[0]).alias("status"),
                                   F.lit(STUB_PAYLOAD).alias("payload"), *extra)
