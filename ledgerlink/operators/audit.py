"""Audit trails: observation counts, consumed and produced records, offsets and restore sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink.functions import codec

# What audit_offsets and restore_sizes compute, stated in SQL over the exported logs as tables.
INPUT_OFFSETS_SQL = """
SELECT topic, partition, max("offset") + 1 AS next_offset, count(*) AS records
FROM (SELECT DISTINCT topic, partition, "offset" FROM posting_request_log
      UNION SELECT DISTINCT topic, partition, "offset" FROM booking_response_log)
GROUP BY topic, partition
"""

CHANGELOG_RESTORE_SIZES_SQL = """
SELECT partition, min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS records,
       count(value) AS upserts
FROM (SELECT DISTINCT ON (topic, partition, "offset") * FROM correlation_store_changelog)
GROUP BY partition
"""

STAGES = ["peek-request-source", "peek-request-sink", "peek-response-source", "peek-response-sink"]


def stage_counts(records: DataFrame, request: str = "request", confirmed: str = "confirmed") -> DataFrame:
    """How many records passed each observation point of the flow, from one row per record and its ``kind``.

    Every request leaves one booking request; every other record is a response,
    and those of the kind ``confirmed`` leave one confirmation each.
    """
    kind = F.col("kind")
    passed = (kind == request, kind == request, kind != request, kind == confirmed)
    taps = F.array(*[F.struct(F.lit(stage).alias("stage"), F.count_if(at).alias("records"))
                     for stage, at in zip(STAGES, passed)])
    return records.groupBy().agg(taps.alias("taps")).select(F.inline("taps"))


def consumed(distinct_env: DataFrame) -> DataFrame:
    """One audit row per consumed record: coordinates, time, key and value as text."""
    return distinct_env.select(F.lit("consume").alias("direction"), "topic", "partition", "offset",
                               F.col("timestamp").alias("ts"), codec.lenient_text(F.col("key")).alias("key"),
                               codec.lenient_text(F.col("value")).alias("value"))


def produced(published_env: DataFrame) -> DataFrame:
    """One audit row per produced record, with the sink's own coordinates and time."""
    return published_env.select(F.lit("produce").alias("direction"), "topic", "partition", "offset",
                                F.col("timestamp").alias("ts"), codec.lenient_text(F.col("key")).alias("key"),
                                codec.lenient_text(F.col("value")).alias("value"))


def offsets(env: DataFrame) -> DataFrame:
    """Per (topic, partition): the next offset to read and the number of distinct records read.

    Copies collapse on the coordinates alone, so only those columns are read.
    """
    return env.select("topic", "partition", "offset").distinct().groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("next_offset"), F.count(F.lit(1)).alias("records"))


def restore_sizes(changelog_env: DataFrame) -> DataFrame:
    """Per changelog partition: first and last offset, records and upserts (copies counted once)."""
    coords = changelog_env.select("topic", "partition", "offset", F.col("value").isNotNull().alias("upsert"))
    return coords.distinct().groupBy("partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("records"), F.count(F.when(F.col("upsert"), 1)).alias("upserts"))
