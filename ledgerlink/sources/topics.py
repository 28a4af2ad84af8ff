"""Read and write topic folders in the Kafka record envelope.

A topic folder is a Parquet directory whose rows are records in the envelope
of Spark's Kafka source (``ledgerlink.schemas.ENVELOPE``). Exported logs are
read with the declared schema, never inferred. The same readers can be pointed
at a Kafka cluster through ``read_kafka`` when the connector is on the
classpath; the jobs only need the envelope columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from ledgerlink.schemas import ENVELOPE

COORDINATES = ["topic", "partition", "offset"]

#: Bytes of log files that a micro-batch takes from a stream of files at most (but always one file). Logs that are
#: read together share the sum.
BATCH_BYTES = 512 << 20


def table_path(tables_dir: str, table: str) -> str:
    """Path of one exported table ``<table>.parquet`` inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{table}.parquet"


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported topic log with the declared envelope schema, copies included."""
    return spark.read.schema(ENVELOPE).parquet(path)


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                    batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Read exported topic log files as a stream of envelopes.

    ``path`` is a folder of log files, or one ``.parquet`` file, which is then
    read from its folder through a file-name filter (stream sources watch folders).
    """
    reader = _bounded_stream(spark, ENVELOPE, max_files_per_trigger, batch_bytes)
    if path.endswith(".parquet") and not _is_dir(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def read_stream(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read what a streaming job commits to a folder as a stream."""
    return _bounded_stream(spark, schema).parquet(folder)


def _bounded_stream(spark: SparkSession, schema: StructType, max_files: int | None = None,
                    batch_bytes: int = BATCH_BYTES) -> DataStreamReader:
    limit = ("maxFilesPerTrigger", str(max_files)) if max_files else ("maxBytesPerTrigger", str(batch_bytes))
    return spark.readStream.schema(schema).option(*limit)


def batch_shares(spark: SparkSession, paths: list[str]) -> list[int]:
    """Bytes that a micro-batch takes from each of these logs, by their sizes, so that all of them end together.

    With equal shares the smaller log would run ahead, and responses would come long before their requests.
    """
    sizes = [max(_size(spark, path), 1) for path in paths]
    return [-(-len(paths) * BATCH_BYTES * size // sum(sizes)) for size in sizes]


def make_folder(spark: SparkSession, path: str) -> None:
    """Make a folder, unless it is there."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(p)


def _size(spark: SparkSession, path: str) -> int:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getContentSummary(p).getLength() if fs.exists(p) else 0


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_kafka(spark: SparkSession, bootstrap: str, topic: str, stream: bool = True) -> DataFrame:
    """Read a Kafka topic with headers, committed records only (needs the Kafka connector)."""
    reader = spark.readStream if stream else spark.read
    df = (reader.format("kafka")
          .option("kafka.bootstrap.servers", bootstrap)
          .option("subscribe", topic)
          .option("includeHeaders", "true")
          .option("kafka.isolation.level", "read_committed")
          .option("startingOffsets", "earliest")
          .load())
    return df.select(*[F.col(f.name).cast(f.dataType) for f in ENVELOPE.fields])


def distinct_records(env: DataFrame) -> DataFrame:
    """One row per record: identical export copies, equal in (topic, partition, offset), collapse.

    Exported copies of a record are identical rows, so whole rows serve as the
    key: a hash aggregation with map-side combining, where keeping the first
    value of every other column by coordinates would need a sort aggregation.
    """
    return env.distinct()


def last_offset(written: DataFrame | None) -> int:
    """The greatest offset of a written topic, -1 if it holds nothing."""
    found = None if written is None else written.agg(F.max("offset")).first()[0]
    return -1 if found is None else found


def with_sink_coordinates(records: DataFrame, topic: str, partitions: int = 8, after: int = -1) -> DataFrame:
    """Give outgoing key/value records a topic, a key-hashed partition, an offset and a write time.

    The partition follows the key as a Kafka producer's would (null keys spread by
    the record itself); offsets are unique and greater than ``after``, not dense.
    """
    part: Column = F.when(F.col("key").isNotNull(), F.pmod(F.hash("key"), F.lit(partitions))) \
        .otherwise(F.pmod(F.hash("value"), F.lit(partitions)))
    cols = [F.col("key"), F.col("value"), F.lit(topic).alias("topic"),
            part.cast("int").alias("partition"),
            (F.monotonically_increasing_id() + F.lit(after + 1)).alias("offset"),
            F.current_timestamp().alias("timestamp"),
            F.lit(0).alias("timestampType")]
    if "headers" in records.columns:
        cols.append(F.col("headers"))
    else:
        cols.append(F.array().cast(ENVELOPE["headers"].dataType).alias("headers"))
    return records.select(*cols)


def write_topic(records: DataFrame, folder: str, topic: str, partitions: int = 8) -> str:
    """Append key/value records to a topic folder; returns the folder.

    Appending never replaces earlier files; a Spark write commits its files
    only when the whole job succeeds, so readers see whole runs. Offsets go on
    from the last one in the folder.
    """
    spark = records.sparkSession
    after = last_offset(read_topic(spark, folder)) if _is_dir(spark, folder) else -1
    (with_sink_coordinates(records, topic, partitions, after)
     .write.mode("append").parquet(folder))
    return folder


def read_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Read a published topic folder back: committed files only, envelope schema."""
    return spark.read.schema(ENVELOPE).parquet(folder)


def write_kafka(records: DataFrame, bootstrap: str, topic: str) -> None:
    """Publish key/value records (headers kept when present) to a Kafka topic; needs the Kafka connector.

    Spark's Kafka sink is at-least-once: a retried task can publish a record twice.
    """
    cols = ["key", "value"] + (["headers"] if "headers" in records.columns else [])
    (records.select(*cols).write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap).option("topic", topic).save())


def relay_to_kafka(spark: SparkSession, outbox_folder: str, bootstrap: str, checkpoint: str,
                   topics_to_relay: tuple[str, ...]):
    """Stream the committed rows of a streaming job's outbox folder to their Kafka topics.

    The outbox is the exactly-once file sink of a streaming job (rows with
    ``out_topic``, ``key``, ``value`` and the triggering record's
    ``rec_topic``/``rec_partition``/``rec_offset``). Relaying is
    at-least-once, so every record carries its source coordinates as headers
    for consumers to drop redeliveries. Needs the Kafka connector.
    """
    schema = spark.read.parquet(outbox_folder).schema
    rows = (spark.readStream.schema(schema).parquet(outbox_folder)
            .filter(F.col("out_topic").isin(*topics_to_relay)))
    coord = F.concat_ws("/", F.col("rec_topic"), F.col("rec_partition").cast("string"),
                        F.col("rec_offset").cast("string"))
    headers = F.array(F.struct(F.lit("x-source-record").alias("key"), F.encode(coord, "UTF-8").alias("value")))
    return (rows.select(F.col("out_topic").alias("topic"), "key", "value", headers.alias("headers"))
            .writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap)
            .option("checkpointLocation", checkpoint).start())
