"""Readers for topic dumps and typed event tables.

A dataset folder holds one Parquet file per table (``<folder>/<name>.parquet``).
Every reader declares its schema, so nothing is inferred and a streaming read
sees the same columns as a batch read. A Kafka topic can be read with the same
column names through :func:`read_kafka_topic`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Input topic: arrival offset, key and value bytes, producer time and headers.
TOPIC_RECORDS_SCHEMA = (
    "log_offset bigint, key binary, value binary, record_ts timestamp, "
    "headers array<struct<key:string, value:binary>>"
)
# Event topic: event name as key, JSON payload as value.
EVENT_PAYLOADS_SCHEMA = "log_offset bigint, key binary, payload binary, record_ts timestamp"
# Output topic of the release job: released key, due time, release tick.
SINK_RECORDS_SCHEMA = "log_offset bigint, key binary, value binary, record_ts timestamp"
# Input topic with several partitions; offsets count within a partition.
PARTITIONED_RECORDS_SCHEMA = "log_offset bigint, topic_partition bigint, key binary, value binary, record_ts timestamp"
# Typed events before they are published.
EVENT_MODELS_SCHEMA = "event_id bigint, name string, date_time timestamp, number int"

SCHEMAS = {
    "topic_records": TOPIC_RECORDS_SCHEMA,
    "event_payloads": EVENT_PAYLOADS_SCHEMA,
    "sink_records": SINK_RECORDS_SCHEMA,
    "partitioned_records": PARTITIONED_RECORDS_SCHEMA,
    "event_models": EVENT_MODELS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one table of a dataset folder with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def read_topic_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_records")


def read_event_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "event_payloads")


def read_sink_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sink_records")


def read_event_models(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "event_models")


def read_partitioned_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "partitioned_records")


def read_topic_stream(
    spark: SparkSession, path: str, schema: str | StructType, files_per_trigger: int | None = 1
) -> DataFrame:
    """Streaming read of a folder of topic log segments (Parquet files).

    Each micro-batch takes the files added since the last one, oldest first;
    ``files_per_trigger`` caps how many files one micro-batch takes (None
    takes all new files). Progress is tracked in the query's checkpoint.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def read_table_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Streaming read of one table of a dataset folder; its files form one micro-batch.

    The braces make the path a pattern, which may name a single file as well as a folder.
    """
    return read_topic_stream(spark, f"{folder.rstrip('/')}/{{{name}.parquet}}", SCHEMAS[name], None)


def read_kafka_topic(
    spark: SparkSession, servers: str, topic: str, stream: bool = True
) -> DataFrame:
    """A Kafka topic with the column names of the topic dumps.

    Offsets order one Kafka partition only; for several partitions see
    :func:`tickwise.operators.records.partitioned_scan`. Needs the Kafka connector on the class path.
    """
    reader = spark.readStream if stream else spark.read
    raw = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("includeHeaders", "true")
        .load()
    )
    return raw.select(
        F.col("offset").alias("log_offset"),
        F.col("partition").cast("long").alias("topic_partition"),
        "key",
        "value",
        F.col("timestamp").alias("record_ts"),
        F.col("headers").cast("array<struct<key:string, value:binary>>").alias("headers"),
    )


def write_kafka_topic(records: DataFrame, servers: str, topic: str) -> None:
    """Append the key and value bytes of ``records`` to a Kafka topic.

    The broker or its client sets the record time. Needs the Kafka connector
    on the class path. A record counts as written when all replicas have it. A
    task that is run again sends its records again, so readers should expect
    repeats at new offsets.
    """
    (
        records.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("kafka.acks", "all")
        .option("topic", topic)
        .save()
    )
