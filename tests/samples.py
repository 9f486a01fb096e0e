"""Builders for small test inputs. All addresses, accounts and locations are synthetic."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plantwatch import schemas
from plantwatch.sources.dataset import TABLE_SCHEMAS

START = datetime(2024, 3, 4, 23, 50, tzinfo=UTC)
GREEN, RED = "38.5", "21.5"

_HEALTHY_DEFAULTS = {
    "acct_nbr": "A1",
    "node": "N1",
    "poll_time": "04-MAR-24 23:49:00",
    "serl_nbr": "S1",
    "cm_icfr": "1.5",
    "ripples": "0",
    "upstrm_chnl_bandwidth": "6.4",
    "pre_eq_tap_9": "-20",
    "pre_eq_tap_10": "-30",
}


def make_record(modem="M1", house="H1", snr=GREEN, **fields) -> tuple:
    """The 25 fields of a valid telemetry record, with the given ones replaced."""
    values = {
        **_HEALTHY_DEFAULTS,
        "equip_addr": modem,
        "hse_id": house,
        schemas.SNR_COLUMN: snr,
        **fields,
    }
    return tuple(values.get(name, "") for name in schemas.RECORD_FIELDS)


def as_line(fields: Sequence[str | None]) -> str:
    """Serialize a record in the topic's pipe-delimited format."""
    return "|".join(field or "" for field in fields)


def make_message(offset: int, elapsed_seconds: float, *record_args, **fields) -> tuple:
    """Build a message with a `make_record` payload, received `elapsed_seconds` after `START`."""
    return (
        offset,
        START + timedelta(seconds=elapsed_seconds),
        as_line(make_record(*record_args, **fields)),
    )


def make_device(device_id, upstream_id=None, house=None, **fields) -> tuple:
    """Build the eight fields of a topology line."""
    device_type = "address" if house else "tap"
    values = {
        "device_type": device_type,
        "house_id": house,
        "upstream_device_id": upstream_id,
        **fields,
    }
    return device_id, *(values.get(name) for name in schemas.DEVICE_FIELDS[1:])


def add_row_numbers(rows: Iterable[tuple]) -> list[tuple]:
    """Prepend a 1-based row number to each row."""
    return [(row_number, *row) for row_number, row in enumerate(rows, 1)]


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from rows and a StructType or DDL schema."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow(schema, rows), schema)


def topology(spark: SparkSession, *devices: tuple) -> DataFrame:
    """Create a DataFrame of topology export lines."""
    return make_df(spark, schemas.TOPOLOGY_LINE_SCHEMA, add_row_numbers(devices))


def polls(spark: SparkSession, *records: tuple) -> DataFrame:
    """Create a DataFrame of poll export rows."""
    return make_df(spark, schemas.POLL_SCHEMA, add_row_numbers(records))


def messages(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Create a DataFrame of topic messages."""
    return make_df(spark, schemas.MESSAGE_SCHEMA, rows)


def write_data_folder(data_dir: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Write every table to `data_dir` as Parquet; those missing from `tables` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def _to_arrow(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
