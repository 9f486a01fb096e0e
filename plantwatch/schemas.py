"""Schemas for the library's input and output records. Readers never use schema inference."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_schema(**field_types: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in field_types.items()])


def build_string_schema(names: tuple[str, ...]) -> StructType:
    """Build a schema with a string column for each name."""
    return _build_schema(**dict.fromkeys(names, StringType()))


# Telemetry record fields in positional order, shared by the poll export and message payloads.
RECORD_FIELDS = (
    "equip_addr",
    "site_id",
    "acct_nbr",
    "equip_type",
    "outlet_nbr",
    "active_ind",
    "hse_id",
    "area_code",
    "node",
    "equip_stats_snr_val",
    "tx_power",
    "rx_power",
    "poll_time",
    "serl_nbr",
    "model_name",
    "maker_code",
    "service_tier",
    "headend",
    "port_nbr",
    "cm_icfr",
    "ripples",
    "upstrm_chnl_bandwidth",
    "pre_eq_tap_9",
    "pre_eq_tap_10",
    "channel_cnt",
)

SNR_COLUMN = "equip_stats_snr_val"

# Schema of a valid record after type casting and applying both fault rules.
READING_SCHEMA = _build_schema(
    equip_addr=StringType(),
    acct_nbr=StringType(),
    hse_id=StringType(),
    node=StringType(),
    equip_stats_snr_val=FloatType(),
    serl_nbr=StringType(),
    cm_icfr=FloatType(),
    ripples=IntegerType(),
    upstrm_chnl_bandwidth=FloatType(),
    pre_eq_tap_9=FloatType(),
    pre_eq_tap_10=FloatType(),
    inhome_wiring_flag=IntegerType(),
    mer_flag=IntegerType(),
)
READING_COLUMNS = tuple(READING_SCHEMA.names)
READING_DDL = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in READING_SCHEMA
)

# Topology export fields in positional order.
DEVICE_FIELDS = (
    "id",
    "device_type",
    "gnis_id",
    "latitude",
    "longitude",
    "house_id",
    "node_number",
    "upstream_device_id",
)

# Household map fields in positional order.
HOUSEHOLD_MAP_FIELDS = (
    "id",
    "house_id",
    "gnis_id",
    "latitude",
    "longitude",
    "node_number",
    "upstream_path",
)

LOOKUP_COLUMNS = (*DEVICE_FIELDS, "node_path", "mer_flag", "topology_level")

POLL_SCHEMA = StructType(
    [StructField("poll_no", LongType()), *build_string_schema(RECORD_FIELDS)]
)
TOPOLOGY_LINE_SCHEMA = StructType(
    [StructField("line_no", LongType()), *build_string_schema(DEVICE_FIELDS)]
)
MESSAGE_SCHEMA = _build_schema(
    msg_offset=LongType(), received_at=TimestampType(), msg_value=StringType()
)
TOPIC_RECORD_SCHEMA = _build_schema(
    record_no=LongType(),
    topic=StringType(),
    partition_no=IntegerType(),
    partition_offset=LongType(),
    received_at=TimestampType(),
    msg_value=StringType(),
)
PACKET_SCHEMA = _build_schema(
    packet_id=LongType(), sent_at=TimestampType(), payload=BinaryType()
)
FLAG_WRITE_SCHEMA = _build_schema(
    write_no=LongType(),
    device_key=StringType(),
    mer_flag=FloatType(),
    topology_level=IntegerType(),
)
REQUEST_SCHEMA = _build_schema(
    request_id=LongType(), requested_at=TimestampType(), device_id=StringType()
)
TEXT_LINE_SCHEMA = _build_schema(line_no=LongType(), raw_line=StringType())
