"""Text file I/O for poll and topology exports, the household map, and device JSON lines.

Writers fail if the output path already exists; they never overwrite.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantwatch.functions.text import empty_if_null
from plantwatch.operators.keyed import join_skewed
from plantwatch.operators.projection import compute_once
from plantwatch.schemas import (
    DEVICE_FIELDS,
    HOUSEHOLD_MAP_FIELDS,
    RECORD_FIELDS,
    build_string_schema,
)
from plantwatch.storage.scratch import materialize

DEVICE_JSON_FIELDS = (*DEVICE_FIELDS, "node_path")
# Sort columns that order records by file name, then by position within the file.
FILE_POSITION_COLUMNS = ("file_path", "file_block_start", "row_id")

# Standard CSV quoting, preserving leading and trailing whitespace.
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_REQUIRED_TOPOLOGY_FIELDS = ("id", "upstream_device_id")


def read_poll_export(
    spark: SparkSession, location: str, *, line_breaks: bool = True
) -> DataFrame:
    """Read the poller's quoted CSV, skipping the header and adding row numbers as `poll_no`.

    `line_breaks` allows multiline quoted fields, which prevents Spark from splitting the file.
    Deliver a large export as multiple files, or disable the option if every record is on one line.
    """
    reader = spark.read.schema(build_string_schema(RECORD_FIELDS)).options(
        **CSV_OPTIONS
    )
    return _add_row_numbers(
        reader.csv(location, header=True, multiLine=line_breaks), "poll_no"
    )


def read_topology_export(
    spark: SparkSession,
    location: str,
    *,
    by_position: bool = False,
    line_breaks: bool = True,
    with_attributes: bool = False,
) -> DataFrame:
    """Read the plant topology CSV export, adding row numbers as `line_no`.

    Columns are matched by header name, ignoring case and order; only ID and UPSTREAM_DEVICE_ID
    are required. `by_position` skips the header and matches columns by position instead. For
    `line_breaks`, see `read_poll_export`. `with_attributes` adds an `attributes` map from each
    header name to its string value, with the eight standard names in upper case.
    """
    reader = spark.read.options(header=True, multiLine=line_breaks, **CSV_OPTIONS)
    if by_position:
        return _add_row_numbers(
            reader.schema(build_string_schema(DEVICE_FIELDS)).csv(location), "line_no"
        )
    raw_df = reader.csv(location, enforceSchema=False)
    normalized = {name: name.strip().lower() for name in raw_df.columns}
    header = [
        normalized[name].upper() if normalized[name] in DEVICE_FIELDS else name
        for name in normalized
    ]
    aliases = {name: f"field{index}" for index, name in enumerate(header)}
    missing = [
        name.upper()
        for name in _REQUIRED_TOPOLOGY_FIELDS
        if name.upper() not in aliases
    ]
    if missing:
        raise ValueError(f"the topology export has no column {' or '.join(missing)}")
    fields = [
        F.expr(f"{aliases.get(n.upper(), 'string(NULL)')} AS {n}")
        for n in DEVICE_FIELDS
    ]
    if with_attributes:
        values = F.array(*map(empty_if_null, aliases.values()))
        fields.append(
            F.map_from_arrays(F.lit(list(aliases)), values).alias("attributes")
        )
    positional_df = raw_df.toDF(*[f"field{index}" for index in range(len(header))])
    return _add_row_numbers(positional_df.select(*fields), "line_no")


def read_text_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read plain text into `line_no` and `raw_line` columns."""
    return _add_row_numbers(
        spark.read.text(location).selectExpr("value AS raw_line"), "line_no"
    )


def _with_file_position(df: DataFrame) -> DataFrame:
    """Add `FILE_POSITION_COLUMNS` to a DataFrame read directly from files."""
    return df.selectExpr(
        "*",
        "_metadata.file_path",
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS row_id",
    )


def _add_row_numbers(df: DataFrame, output_col: str) -> DataFrame:
    """Number rows from 1 by file name and position, regardless of how Spark splits the files.

    Rows are counted per split, so only one summary row per split needs a global sort.
    """
    split_key = FILE_POSITION_COLUMNS[:2]
    indexed_df = materialize(_with_file_position(df))
    stats_df = indexed_df.groupBy(*split_key).agg(
        F.count("*").alias("size"), F.max("row_id").alias("last_id")
    )
    cumulative_count = F.sum("size").over(Window.orderBy(*split_key))
    offsets_df = stats_df.select(
        *split_key, (cumulative_count - F.col("last_id")).alias("shift")
    )
    return join_skewed(indexed_df, offsets_df, split_key).selectExpr(
        f"row_id + shift AS {output_col}", *df.columns
    )


def write_household_map(household_map_df: DataFrame, location: str) -> None:
    """Write the household map as CSV without a header."""
    output_df = household_map_df.select(*HOUSEHOLD_MAP_FIELDS)
    output_df.write.options(emptyValue="", **CSV_OPTIONS).csv(location)


def read_household_map(
    spark: SparkSession, location: str, *, line_breaks: bool = True
) -> DataFrame:
    """Read the CSV written by `write_household_map`, returning empty fields as ''.

    For `line_breaks`, see `read_poll_export`.
    """
    reader = spark.read.schema(build_string_schema(HOUSEHOLD_MAP_FIELDS)).options(
        **CSV_OPTIONS
    )
    return reader.csv(location, multiLine=line_breaks, lineSep="\n").fillna("")


def write_device_json(devices_df: DataFrame, location: str) -> None:
    """Write one JSON object per device: its fields, NODE_PATH and an empty CHILDREN object.

    Uses the `attributes` column if present, otherwise the eight standard fields in upper case.
    """
    if "attributes" not in devices_df.columns:
        fields = [
            f"coalesce({name}, '') AS {name.upper()}" for name in DEVICE_JSON_FIELDS
        ]
        empty_children = "CAST(map() AS map<string, string>) AS CHILDREN"
        devices_df.selectExpr(*fields, empty_children).write.json(location)
        return
    attributes_expr = (
        "map_filter(attributes, (name, text) -> name NOT IN ('NODE_PATH', 'CHILDREN'))"
    )
    json_col = F.to_json(
        F.expr(f"map_concat({attributes_expr}, map('NODE_PATH', node_path))")
    )
    # Map values must share one type, so append the non-string CHILDREN field after serialization.
    devices_df.select(
        F.regexp_replace(json_col, r"\}\z", ',"CHILDREN":{}}')
    ).write.text(location)


def read_device_json(spark: SparkSession, location: str) -> DataFrame:
    """Parse device JSON lines into `DEVICE_JSON_FIELDS`.

    Each row also has its raw `line`, `FILE_POSITION_COLUMNS`, and a `readable` flag indicating
    whether it parsed as a valid device.
    """
    schema = build_string_schema(
        (*[name.upper() for name in DEVICE_JSON_FIELDS], "broken")
    )
    lines_df = _with_file_position(
        spark.read.text(location).selectExpr("value AS line")
    )
    device = F.from_json("line", schema, {"columnNameOfCorruptRecord": "broken"})
    return compute_once(
        lines_df.filter("trim(line) <> ''"), "device", device
    ).selectExpr(
        *[f"device.{name.upper()} AS {name}" for name in DEVICE_JSON_FIELDS],
        "line",
        *FILE_POSITION_COLUMNS,
        "coalesce(device.broken IS NULL AND device.ID <> '', false) AS readable",
    )
