"""Order and audit records from partitioned topics, where partition and offset identify a message.

Within a partition, messages are ordered by offset alone, since timestamps can repeat or decrease.
Across partitions, they are ordered by timestamp.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.operators.keyed import get_latest_per_key
from plantwatch.operators.readings import parse_lines
from plantwatch.operators.sequences import (
    RunningMax,
    Lag,
    RunningSum,
    with_window_measures,
)

PARTITION_KEYS = ("topic", "partition_no")
OFFSET_KEYS = (*PARTITION_KEYS, "partition_offset")
OFFSET_KEYS_DDL = "topic string, partition_no int, partition_offset bigint"


def assign_message_offsets(records: DataFrame, first_offset: int) -> DataFrame:
    """Convert stored records to messages with a sequential `msg_offset` starting at `first_offset`.

    Records are ordered by the running maximum timestamp of their partition. This interleaves
    partitions by time while preserving the order within each one.
    """
    clock_measure = {"clock": RunningMax("received_at")}
    with_clock = with_window_measures(
        records, PARTITION_KEYS, ["partition_offset"], clock_measure, stored=True
    )
    single_group = with_clock.withColumn("line", F.lit(0))
    numbered = with_window_measures(
        single_group, ["line"], ["clock", *OFFSET_KEYS], {"place": RunningSum("1L")}
    )
    offset = F.col("place") - 1 + first_offset
    return numbered.select(offset.alias("msg_offset"), "received_at", "msg_value")


def get_latest_across_partitions(candidates: DataFrame) -> DataFrame:
    """Return each modem's most recently received reading, given its last one in each partition."""
    return get_latest_per_key(
        candidates, ["equip_addr"], ["received_at", *PARTITION_KEYS]
    )


def audit_offsets(records: DataFrame) -> DataFrame:
    """Report each partition's offset range, gaps, and duplicate, invalid or out-of-order messages.

    Records with the same offset are deduplicated, keeping the lowest `record_no`.
    """
    messages = (
        parse_lines(records)
        .groupBy(*OFFSET_KEYS)
        .agg(
            F.expr("min_by(received_at, record_no) AS received_at"),
            F.expr("min_by(valid, record_no) AS valid"),
            F.expr("count(*) - 1 AS repeats"),
        )
    )
    measures = {
        "previous_offset": Lag("partition_offset"),
        "clock": RunningMax("received_at"),
    }
    return (
        with_window_measures(messages, PARTITION_KEYS, ["partition_offset"], measures)
        .groupBy(*PARTITION_KEYS)
        .agg(
            F.expr("min(partition_offset) AS first_offset"),
            F.expr("max(partition_offset) AS last_offset"),
            F.expr("count(*) AS messages"),
            F.expr("sum(repeats) AS redelivered"),
            F.expr("count_if(previous_offset + 1 < partition_offset) AS gaps"),
            F.expr("count_if(NOT valid) AS invalid_messages"),
            F.expr("count_if(received_at < clock) AS out_of_order"),
        )
    )
