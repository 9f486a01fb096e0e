"""Clean and deduplicate topology export lines into one row per device."""

from pyspark.sql import DataFrame

from plantwatch.functions.text import to_number
from plantwatch.operators.keyed import get_latest_per_key
from plantwatch.schemas import DEVICE_FIELDS


def clean_lines(lines: DataFrame) -> DataFrame:
    """Replace empty topology fields with null. Values are not trimmed, as ids match exactly."""
    return lines.selectExpr(
        "line_no", *[f"nullif({name}, '') AS {name}" for name in DEVICE_FIELDS]
    )


def get_lines_without_id(lines: DataFrame) -> DataFrame:
    """Return the lines with a null or empty device id."""
    return lines.filter("id IS NULL OR id = ''")


def get_latest_devices(lines: DataFrame) -> DataFrame:
    """Deduplicate by id, keeping the last line because later lines correct earlier ones."""
    return get_latest_per_key(
        clean_lines(lines.filter("id <> ''")), ["id"], ["line_no"]
    )


def get_first_listed_devices(lines: DataFrame) -> DataFrame:
    """Deduplicate by id, keeping the first line to match how the household map resolves ids."""
    return get_latest_per_key(
        clean_lines(lines.filter("id <> ''")), ["id"], ["-line_no"]
    )


def upsert_devices(devices: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into `devices` by id, replacing matched rows in full."""
    unchanged = devices.join(updates.select("id"), "id", "left_anti")
    return unchanged.unionByName(updates.select(devices.columns))


def with_coordinates(devices: DataFrame) -> DataFrame:
    """Cast `latitude` and `longitude` to double; non-numeric values become null."""
    coordinates = {
        axis: to_number(axis, "double") for axis in ("latitude", "longitude")
    }
    return devices.withColumns(coordinates)


def households(devices: DataFrame) -> DataFrame:
    """Return the devices that have a `house_id`, regardless of device type."""
    return devices.filter("house_id IS NOT NULL")


def get_mapped_houses(devices: DataFrame) -> DataFrame:
    """Return the distinct `hse_id` values in the topology."""
    return households(devices).selectExpr("house_id AS hse_id").distinct()
