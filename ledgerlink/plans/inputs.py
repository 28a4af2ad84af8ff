"""The exported logs of one folder as the frames the jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlink import session
from ledgerlink.operators import changelog, correlate, decode, sequence
from ledgerlink.schemas import CHANGELOG_TOPIC, REQUEST_LOG, RESPONSE_LOG, STORE_CHANGELOG
from ledgerlink.sources import topics


def log(spark: SparkSession, tables_dir: str, table: str, distinct: bool = True) -> DataFrame:
    """An exported log in its envelope; with ``distinct`` one row per (topic, partition, offset)."""
    env = topics.read_log(spark, topics.table_path(tables_dir, table))
    return topics.distinct_records(env) if distinct else env


def classified_requests(spark, tables_dir) -> DataFrame:
    """Every request-log row with its decoding verdict (copies included)."""
    return decode.classify_requests(log(spark, tables_dir, REQUEST_LOG, distinct=False))


def classified_responses(spark, tables_dir) -> DataFrame:
    """Every response-log row with its decoding verdict (copies included)."""
    return decode.classify_responses(log(spark, tables_dir, RESPONSE_LOG, distinct=False))


def requests(spark, tables_dir, distinct=True) -> DataFrame:
    """Typed valid posting requests (with their topic); with ``distinct`` copies collapse after decoding."""
    typed = decode.typed(classified_requests(spark, tables_dir), decode.REQUEST_FIELDS, ["topic"])
    return typed.distinct() if distinct else typed


def responses(spark, tables_dir, distinct=True) -> DataFrame:
    """Typed valid booking responses (with their topic); with ``distinct`` copies collapse after decoding."""
    typed = decode.typed(classified_responses(spark, tables_dir), decode.RESPONSE_FIELDS, ["topic"])
    return typed.distinct() if distinct else typed


def dead_letters(spark, tables_dir, table: str) -> DataFrame:
    """The distinct undecodable records of one log with the first reason that applies."""
    classified = classified_requests(spark, tables_dir) if table == REQUEST_LOG \
        else classified_responses(spark, tables_dir)
    return decode.dead_letters(classified).distinct()


def border_distance(spark, tables_dir, *tables: str) -> int:
    """Records between the borders of a walk over these logs, from the row counts that their files state."""
    return sequence.border_distance(sum(log(spark, tables_dir, t, distinct=False).count() for t in tables))


def walk(spark, tables_dir, restored: DataFrame | None = None,
         border_every: int | None = None) -> DataFrame:
    """The correlation walk over both logs. Copies collapse inside the walk's own exchange."""
    read = [REQUEST_LOG, RESPONSE_LOG] + ([] if restored is None else [STORE_CHANGELOG])
    return correlate.walk(requests(spark, tables_dir, distinct=False),
                          responses(spark, tables_dir, distinct=False), restored=restored,
                          border_every=border_every or border_distance(spark, tables_dir, *read), store_topic=CHANGELOG_TOPIC)


def keyed_records(spark, tables_dir) -> DataFrame:
    """Coordinates and booking id of every valid record, without order or neighbours."""
    at = ["booking_id", "side", "rec_partition", "rec_offset"]
    return (correlate.request_rows(requests(spark, tables_dir, distinct=False)).select(*at)
            .union(correlate.response_rows(responses(spark, tables_dir, distinct=False)).select(*at)).distinct())


def store_changelog(spark, tables_dir, distinct=True) -> DataFrame:
    """Decoded store changelog rows."""
    return changelog.decode_changelog(log(spark, tables_dir, STORE_CHANGELOG, distinct))


def restored(spark, tables_dir, as_of: int | None = None) -> DataFrame:
    """Pending requests restored from the store changelog (copies need no collapsing: last wins)."""
    return changelog.restore_pending(store_changelog(spark, tables_dir, distinct=False), as_of)


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a frame that several outputs read: a reliable checkpoint in the shared folder.

    The checkpoint keeps the frame's partitioning, so readers grouping by the
    same keys need no new shuffle, and it survives the loss of executors.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(session.checkpoint_root(df.sparkSession) + "/ledgerlink/rdd")
    return df.checkpoint(eager=True)
