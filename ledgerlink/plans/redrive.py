"""Send dead-lettered booking responses with a repairable status again.

A booking service that writes ``"success "`` for ``SUCCESS`` has answered all the
same. Such responses are repaired and applied to the requests that are still
pending after both logs, in correlation order; everything else stays in quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink import session
from ledgerlink.functions import codec
from ledgerlink.operators import correlate, decode, encode, postings
from ledgerlink.plans import inputs, runs
from ledgerlink.schemas import CONFIRMATION_TOPIC, RESPONSE_LOG, STATUS_NAMES
from ledgerlink.sources import versions

OUTCOMES, QUARANTINE = "outcomes", "dead-letters"
COLUMNS = ["rec_partition", "rec_offset", "reason", "outcome", "status", "rec_key", "correlationId", "payload"]


def repaired_status(parsed: Column) -> Column:
    """The status that a response's text means but for case and surrounding white space, else null."""
    text = F.when(F.schema_of_variant(F.variant_get(parsed, "$.status", "variant")) == "STRING",
                  F.try_variant_get(parsed, "$.status", "string"))
    word = F.upper(F.regexp_extract(text, r"^\p{IsWhite_Space}*([A-Za-z]+)\p{IsWhite_Space}*\z", 1))
    return F.when(word.isin(*STATUS_NAMES), word)


def repair(dead: DataFrame) -> DataFrame:
    """Dead letters with the ``status`` they are repaired to, null for those that can't be."""
    status = F.when(F.col("reason") == decode.UNKNOWN_STATUS, repaired_status(F.col("_v")))
    return codec.with_parsed_value(dead, F.col("value")).select(*dead.columns, status.alias("status"))


def settle(repaired: DataFrame, pending: DataFrame, clock: Column | None = None) -> DataFrame:
    """What became of each dead letter: ``confirmed``, ``orphan`` or ``not_repaired``.

    A pending request is confirmed by the first repaired response of its booking
    id that doesn't precede it. That response is found by partial aggregation, so
    an id with many dead letters is never gathered in one task.
    """
    answers = repaired.filter("status is not null").select(
        codec.text_of(F.col("key")).alias("answered"), codec.epoch_ms(F.col("timestamp")).alias("resp_ts"),
        F.col("partition").alias("resp_partition"), F.col("offset").alias("resp_offset"), "status")
    waiting = pending.select("booking_id", F.col("rec_ts").alias("req_ts"), F.col("rec_partition").alias("req_partition"),
                             F.col("rec_offset").alias("req_offset"), "paymentUID", "correlationId")
    met = answers.join(waiting, (F.col("answered") == F.col("booking_id")) & (F.col("resp_ts") >= F.col("req_ts")))
    first = met.groupBy("booking_id").agg(F.min(F.struct(
        "resp_ts", "resp_partition", "resp_offset", "status", "req_partition", "req_offset", "paymentUID",
        "correlationId")).alias("pair"))
    confirmed = postings.project_posting_confirmation(first.select("pair.*"), clock, ["req_partition", "req_offset"])
    outcome = (F.when(F.col("status").isNull(), F.lit("not_repaired"))
               .when(F.col("req_offset").isNull(), F.lit("orphan")).otherwise(F.lit("confirmed")))
    return (repaired.withColumnsRenamed({"partition": "rec_partition", "offset": "rec_offset"})
            .join(confirmed.drop("status"), ["rec_partition", "rec_offset"], "left").withColumn("outcome", outcome))


def redrive(dead: DataFrame, pending: DataFrame, root: str) -> DataFrame:
    """Settle the dead letters that no earlier run under ``root`` has settled; return the outcomes of all runs.

    Outcomes are written first, and what is published or kept in quarantine
    follows from them, version by version. An interrupted run is thus completed
    by the next one, and no response or request is used twice.
    """
    spark = dead.sparkSession
    settled = versions.read_all(spark, f"{root}/{OUTCOMES}")
    if settled is not None:
        used = settled.filter("outcome = 'confirmed'").select(
            F.col("req_partition").alias("rec_partition"), F.col("req_offset").alias("rec_offset"))
        pending = pending.join(used, ["rec_partition", "rec_offset"], "left_anti")
        dead = dead.join(settled.select(F.col("rec_partition").alias("partition"), F.col("rec_offset").alias("offset")),
                         ["partition", "offset"], "left_anti")
    repaired = inputs.materialize(repair(dead))
    if settled is None or not repaired.isEmpty():
        versions.write_next(settle(repaired, pending), f"{root}/{OUTCOMES}")
    for version, folder in versions.finished(spark, f"{root}/{OUTCOMES}").items():
        found = spark.read.parquet(folder)
        runs.publish(encode.encode_posting_confirmations(found.filter("outcome = 'confirmed'")), root,
                     CONFIRMATION_TOPIC, version)
        versions.write(found.filter("outcome = 'not_repaired'").select("topic", "rec_partition", "rec_offset", "timestamp",
                                                                      "key", "value", "reason"),
                       f"{root}/{QUARANTINE}", version)
    return versions.read_all(spark, f"{root}/{OUTCOMES}")


def redrive_dead_letters(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Confirm requests still pending after both logs by dead-lettered responses whose status can be repaired."""
    return redrive(inputs.dead_letters(spark, tables_dir, RESPONSE_LOG), correlate.pending(inputs.walk(spark, tables_dir)),
                   output_root or session.run_folder(spark, "redrive")).select(*COLUMNS)
