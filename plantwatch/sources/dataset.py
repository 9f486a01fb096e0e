"""Readers for the raw input tables, each a `<table>.parquet` file or folder in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from plantwatch import schemas

TABLE_SCHEMAS = {
    "modem_polls": schemas.POLL_SCHEMA,
    "telemetry_messages": schemas.MESSAGE_SCHEMA,
    "topic_records": schemas.TOPIC_RECORD_SCHEMA,
    "port_packets": schemas.PACKET_SCHEMA,
    "topology_rows": schemas.TOPOLOGY_LINE_SCHEMA,
    "topology_updates": schemas.TOPOLOGY_LINE_SCHEMA,
    "flag_writes": schemas.FLAG_WRITE_SCHEMA,
    "device_requests": schemas.REQUEST_SCHEMA,
    "bank_lines": schemas.TEXT_LINE_SCHEMA,
}
MAX_BATCH_BYTES = 1 << 30


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table listed in `TABLE_SCHEMAS` as a batch DataFrame."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stream a table listed in `TABLE_SCHEMAS` in size-limited micro-batches of whole files."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).option(
        "maxBytesPerTrigger", MAX_BATCH_BYTES
    )
    # The braces make the path a glob, the only form in which a file stream accepts a single file.
    return reader.parquet(f"{data_dir}/{{{table}.parquet}}")
