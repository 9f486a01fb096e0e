"""Sources for the telemetry topic (Kafka or folder-backed) and the packet port.

Every topic type provides `msg_offset`, `received_at` and `msg_value`, so streaming jobs can use
them interchangeably. Kafka offsets are per partition, so Kafka messages also include their topic
and partition. Order-sensitive jobs use these to order each micro-batch; see `operators.partitions`.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from plantwatch.schemas import MESSAGE_SCHEMA, PACKET_SCHEMA, TOPIC_RECORD_SCHEMA
from plantwatch.storage import folders


@dataclass(frozen=True)
class KafkaTopic:
    """One or more Kafka topics. Requires Spark's Kafka connector on the classpath."""

    brokers: str
    topics: tuple[str, ...]
    group: str | None = None
    max_messages_per_batch: int | None = None

    def source_options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka source."""
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": ",".join(self.topics),
            "groupIdPrefix": self.group,
            "maxOffsetsPerTrigger": self.max_messages_per_batch,
        }
        return {
            name: str(value) for name, value in options.items() if value is not None
        }

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Read messages as a stream, splitting high-volume partitions across multiple tasks."""
        reader = spark.readStream.format("kafka").options(**self.source_options())
        records_df = reader.option(
            "minPartitions", spark.sparkContext.defaultParallelism
        ).load()
        return parse_kafka_messages(records_df)

    def publish(self, lines_df: DataFrame) -> None:
        """Publish each `msg_value` without a key. Each task sends a range of `poll_no` in order."""
        if len(self.topics) != 1:
            raise ValueError("messages can be published to exactly one topic")
        options = {"kafka.bootstrap.servers": self.brokers, "topic": self.topics[0]}
        values_df = lines_df.orderBy("poll_no").selectExpr("msg_value AS value")
        values_df.write.format("kafka").options(**options).save()


def parse_kafka_messages(records_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to messages with topic and partition metadata, dropping keys."""
    return records_df.select(
        "topic",
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("partition_offset"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("received_at"),
        F.col("value").cast("string").alias("msg_value"),
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by an append-only folder of Parquet files. Supports one publisher at a time."""

    folder: str
    max_files_per_batch: int | None = None

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Read messages as a stream."""
        return (
            _create_file_stream_reader(spark, self.max_files_per_batch)
            .schema(MESSAGE_SCHEMA)
            .parquet(self.folder)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all existing messages as a batch DataFrame."""
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.folder)

    def append(self, messages_df: DataFrame) -> None:
        """Append messages that already have offsets and arrival times."""
        messages_df.select(*MESSAGE_SCHEMA.names).write.mode("append").parquet(
            self.folder
        )

    def publish(self, lines_df: DataFrame) -> None:
        """Publish each `msg_value` at offset `poll_no`, shifted past existing offsets if needed."""
        spark, offset_shift = lines_df.sparkSession, 0
        if folders.exists(spark, self.folder):
            (max_offset,) = self.read(spark).agg(F.max("msg_offset")).first()
            (min_poll_no,) = lines_df.agg(F.min("poll_no")).first()
            if max_offset is not None and min_poll_no is not None:
                offset_shift = max(max_offset + 1 - min_poll_no, 0)
        metadata_cols = {
            "msg_offset": F.col("poll_no") + offset_shift,
            "received_at": F.current_timestamp(),
        }
        self.append(lines_df.withColumns(metadata_cols))


def open_topic(
    *,
    brokers: str | None = None,
    topics: str | None = None,
    group: str | None = None,
    folder: str | None = None,
    batch_limit: int | None = None,
) -> KafkaTopic | FolderTopic:
    """Return the topic specified either by `brokers` and comma-separated `topics`, or by `folder`.

    `batch_limit` caps the micro-batch size: in messages for Kafka, in files for a folder.
    """
    topic_names = tuple(
        name.strip() for name in (topics or "").split(",") if name.strip()
    )
    if folder and not (brokers or topic_names):
        return FolderTopic(folder, batch_limit)
    if brokers and topic_names and not folder:
        return KafkaTopic(brokers, topic_names, group, batch_limit)
    raise ValueError("give either brokers and topics, or a folder")


def stream_line_files(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream messages from a landing folder of small text files with one record per line.

    Each file name must start with the offset of its first line, as in `000500.txt`. The file's
    modification time is used as the arrival time of all its lines.
    """
    files_df = _create_file_stream_reader(spark, max_files).text(folder, wholetext=True)
    offset_expr = (
        r"try_cast(regexp_extract(_metadata.file_name, r'\A\d+', 0) AS bigint)"
    )
    error_message_expr = "concat('no offset in the name of ', _metadata.file_path)"
    lines_df = files_df.selectExpr(
        f"coalesce({offset_expr}, raise_error({error_message_expr})) AS first_offset",
        "_metadata.file_modification_time AS received_at",
        r"posexplode(split(regexp_replace(value, r'\r?\n\z', ''), r'\r?\n')) AS (place, msg_value)",
    )
    return lines_df.selectExpr(
        "first_offset + place AS msg_offset", "received_at", "msg_value"
    )


def stream_records(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream partitioned topic records from a folder of Parquet files."""
    return (
        _create_file_stream_reader(spark, max_files)
        .schema(TOPIC_RECORD_SCHEMA)
        .parquet(folder)
    )


def stream_packets(spark: SparkSession, folder: str) -> DataFrame:
    """Stream packets from a folder of Parquet files."""
    return spark.readStream.schema(PACKET_SCHEMA).parquet(folder)


def stream_payload_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream port packets stored as one binary file per payload; `packet_id` is the path's hash."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    files_df = spark.readStream.format("binaryFile").schema(schema).load(folder)
    return files_df.selectExpr(
        "xxhash64(path) AS packet_id",
        "modificationTime AS sent_at",
        "content AS payload",
    )


def _create_file_stream_reader(
    spark: SparkSession, max_files: int | None
) -> DataStreamReader:
    reader = spark.readStream
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader
