"""Parse raw telemetry records into typed, flagged readings.

The `parse_*` functions keep every record and add a `valid` column, which `accepted` and
`get_rejected_records` then filter on. They support both batch and streaming DataFrames.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.functions.rules import has_low_snr, has_bad_wiring
from plantwatch.functions.text import are_numbers
from plantwatch.functions.times import parse_poll_time
from plantwatch.operators.keyed import get_latest_per_key
from plantwatch.operators.projection import compute_once
from plantwatch.schemas import READING_COLUMNS, RECORD_FIELDS, SNR_COLUMN

MIN_FIELDS = 24

_TEXT_FIELDS = ("equip_addr", "acct_nbr", "hse_id", "node", "serl_nbr")
# Measurements are cast to 32-bit before any comparison, so an SNR of 31.999999999 rounds to 32.
_NUMERIC_FIELD_TYPES = {
    SNR_COLUMN: "float",
    "cm_icfr": "float",
    "ripples": "int",
    "upstrm_chnl_bandwidth": "float",
    "pre_eq_tap_9": "float",
    "pre_eq_tap_10": "float",
}
_USED_FIELDS = (*_TEXT_FIELDS, *_NUMERIC_FIELD_TYPES, "poll_time")


def encode_lines(polls: DataFrame) -> DataFrame:
    """Serialize poll records as pipe-delimited topic messages, without escaping."""
    fields = ", ".join(RECORD_FIELDS)
    return polls.selectExpr(
        "poll_no", f"array_join(array({fields}), '|', '') AS msg_value"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse the pipe-delimited `msg_value`; the other columns pass through."""
    records = compute_once(lines, "record", F.split("msg_value", r"\|"))
    fields = [f"{_field_sql(name)} AS {name}" for name in _USED_FIELDS]
    return _parse_records(records.selectExpr("*", *fields), lines.columns)


def parse_polls(polls: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Parse poll export records, preserving `poll_no` and `passthrough_columns`."""
    records = polls.selectExpr("*", f"array({', '.join(RECORD_FIELDS)}) AS record")
    return _parse_records(records, ["poll_no", *passthrough_columns])


def _field_sql(name: str) -> str:
    return f"get(record, {RECORD_FIELDS.index(name)})"


def _parse_records(records: DataFrame, passthrough_columns: list[str]) -> DataFrame:
    typed = records.selectExpr(
        *passthrough_columns,
        "record",
        f"coalesce(equip_addr <> '' AND {are_numbers(_NUMERIC_FIELD_TYPES)}, false) AS valid",
        *[f"nullif({name}, '') AS {name}" for name in _TEXT_FIELDS],
        *[
            f"try_cast({name} AS {dtype}) AS {name}"
            for name, dtype in _NUMERIC_FIELD_TYPES.items()
        ],
        f"{parse_poll_time('poll_time')} AS poll_time",
    )
    flags = {
        "inhome_wiring_flag": has_bad_wiring().cast("int"),
        "mer_flag": has_low_snr().cast("int"),
    }
    return typed.withColumns(flags)


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the valid readings from parsed records."""
    return parsed.filter("valid").drop("valid", "record", "msg_value")


def get_rejected_records(parsed: DataFrame) -> DataFrame:
    """Return the invalid records with their raw fields in `record` and a rejection reason.

    `reason` is the first failed check; for an invalid number, `bad_position` is the field index.
    """
    bad_position_cases = " ".join(
        f"WHEN ({are_numbers({_field_sql(name): dtype})}) IS NOT TRUE THEN {RECORD_FIELDS.index(name)}"
        for name, dtype in _NUMERIC_FIELD_TYPES.items()
    )
    invalid = parsed.filter("NOT valid").drop("valid", "poll_time", *READING_COLUMNS)
    return invalid.selectExpr(
        "*",
        "IF(record <> array(''), size(record), 0) AS field_count",
        f"""CASE WHEN field_count = 0 THEN 'empty_line'
            WHEN field_count < {MIN_FIELDS} THEN 'too_few_fields'
            WHEN coalesce({_field_sql("equip_addr")}, '') = '' THEN 'no_equip_addr'
            ELSE 'bad_number' END AS reason""",
        f"IF(reason = 'bad_number', CASE {bad_position_cases} END, NULL) AS bad_position",
    )


def require_valid(parsed: DataFrame) -> DataFrame:
    """Like `accepted`, but fail the Spark job on the first invalid record it processes."""
    error_message = "concat('invalid telemetry record: ', concat_ws('|', record))"
    valid_or_error = F.expr(f"IF(valid, true, raise_error({error_message}))")
    return accepted(parsed.withColumn("valid", valid_or_error))


def message_readings(messages: DataFrame) -> DataFrame:
    """Return the valid readings from topic messages, with their `msg_offset` and `received_at`."""
    return accepted(parse_lines(messages))


def poll_readings(polls: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return the valid readings from the poll export, with `poll_no` and `passthrough_columns`."""
    return accepted(parse_polls(polls, *passthrough_columns))


def filter_has_poll_time(readings: DataFrame) -> DataFrame:
    """Keep the readings with a non-null `poll_time`."""
    return compute_once(readings, "poll_time", F.col("poll_time")).filter(
        "poll_time IS NOT NULL"
    )


def filter_has_house_id(readings: DataFrame) -> DataFrame:
    """Keep the readings with a non-null `hse_id`."""
    return readings.filter("hse_id IS NOT NULL")


def build_snr_history(readings: DataFrame) -> DataFrame:
    """Return one SNR per modem and poll time, keeping the last export row among duplicates."""
    series = filter_has_poll_time(readings).select(
        "equip_addr", "poll_time", "poll_no", SNR_COLUMN, "mer_flag"
    )
    return get_latest_per_key(series, ["equip_addr", "poll_time"], ["poll_no"])


def decode_packet_lines(packets: DataFrame) -> DataFrame:
    """Split valid UTF-8 packets into lines, indexed from 0 and with line endings removed."""
    text = F.try_validate_utf8(F.col("payload").cast("string"))
    indexed_lines = F.posexplode(F.split(text, "\n"))
    lines = packets.select("packet_id", indexed_lines.alias("line_index", "line"))
    line = F.col("line")
    stripped_line = F.when(
        line.endswith("\r"), F.left(line, F.length(line) - 1)
    ).otherwise(line)
    return lines.select("packet_id", "line_index", stripped_line.alias("msg_value"))


def get_undecodable_packets(packets: DataFrame) -> DataFrame:
    """Return the packets whose payload is not valid UTF-8."""
    return packets.filter(~F.is_valid_utf8(F.col("payload").cast("string")))
