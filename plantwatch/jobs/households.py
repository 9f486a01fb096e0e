"""Bulk loads of the household table and the topology flag table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.concurrency import run_concurrently
from plantwatch.functions.rules import health_flag
from plantwatch.functions.text import device_token
from plantwatch.operators.health import (
    compute_house_counts,
    house_modems,
    get_primary_households,
)
from plantwatch.operators.keyed import get_latest_per_key
from plantwatch.operators.readings import message_readings, poll_readings
from plantwatch.storage.scratch import materialize
from plantwatch.storage.warehouse import MIN_WRITE_NO, Warehouse

# Maximum length of the two string columns in the topology flag table.
MAX_KEY_LENGTH = 30


def backfill_households(warehouse: Warehouse, polls: DataFrame) -> None:
    """Load each modem's latest poll without overwriting rows that came from live messages."""
    latest_readings = get_latest_per_key(
        poll_readings(polls), ["equip_addr"], ["poll_no"]
    )
    warehouse.households.append(
        latest_readings.withColumn("msg_offset", F.lit(MIN_WRITE_NO))
    )


def merge_messages(warehouse: Warehouse, messages: DataFrame) -> DataFrame:
    """Upsert the readings in `messages` and return each modem's `action`: inserted or updated."""
    table = warehouse.households
    existing_keys = table.read().selectExpr("equip_addr", "true AS known")
    upserted = table.upsert(message_readings(messages))
    return upserted.join(existing_keys, "equip_addr", "left").selectExpr(
        "equip_addr", "IF(known, 'updated', 'inserted') AS action"
    )


def save_topology_flags(
    warehouse: Warehouse, polls: DataFrame, devices: DataFrame
) -> None:
    """Upsert each mapped house's flag and feeder. Quarantine rows whose keys are too long."""
    table = warehouse.topology_flags
    table.create()
    house_counts = compute_house_counts(house_modems(poll_readings(polls), "poll_no"))
    flags = house_counts.join(get_primary_households(devices), "hse_id").select(
        F.col("hse_id").alias("device_of_interest"),
        health_flag().alias("mer_flag"),
        device_token("feeder_id", "feeder_type").alias("next_device_of_interest"),
        F.lit(0).alias("topology_level"),
    )
    flags = materialize(flags)
    key_length = F.greatest(
        F.length("device_of_interest"), F.length("next_device_of_interest")
    )
    run_concurrently(
        warehouse.spark,
        lambda: table.upsert(flags.filter(key_length <= MAX_KEY_LENGTH)),
        lambda: warehouse.quarantine("topology_flags").append(
            flags.filter(key_length > MAX_KEY_LENGTH)
        ),
    )
