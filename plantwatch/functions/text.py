"""Strict conversions of text fields."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_TRIM_CHARS = "".join(map(chr, range(0x21)))
_CANDIDATE_PRECISIONS = {"float": (6, 7, 8), "double": (15, 16)}
# Enough decimal places for the smallest double.
_MAX_DECIMALS = 325
# Spark's casts accept padded integers, "1f", "1d" and "0x1p3"; these patterns reject them.
_NUMBER_PATTERNS = {
    "int": "[0-9+-]++",
    "float": "[^dDfFxX|]++",
    "double": "[^dDfFxX|]++",
}


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def empty_if_null(text: Column | str) -> Column:
    """Replace nulls with an empty string."""
    return F.coalesce(text, F.lit(""))


def trim_blanks(text: Column | str) -> Column:
    """Strip spaces and control characters from both ends."""
    return F.btrim(text, F.lit(_TRIM_CHARS))


def are_numbers(types_by_expr: Mapping[str, str]) -> str:
    """Build a SQL predicate that checks each string is a finite decimal number of its type.

    `types_by_expr` maps SQL expressions to "int", "float" or "double". A single regex match covers
    all of them, because this runs on every row and a match costs several times as much as a cast.
    """
    finite_checks = [
        f"abs(double(try_cast({text} AS {data_type}))) < double('Infinity')"
        for text, data_type in types_by_expr.items()
    ]
    return " AND ".join([*finite_checks, _matches_number_patterns(types_by_expr)])


def _matches_number_patterns(types_by_expr: Mapping[str, str]) -> str:
    pattern = r"\|".join(
        _NUMBER_PATTERNS[data_type] for data_type in types_by_expr.values()
    )
    return rf"concat_ws('|', {', '.join(types_by_expr)}) RLIKE r'\A{pattern}\z'"


def to_number(text: str, data_type: str) -> Column:
    """Parse the SQL expression `text` as an "int", "float" or "double"; null if it is invalid."""
    # Failed casts are slow. Integers are always finite, so guard them with the regex alone.
    is_valid = (
        _matches_number_patterns({text: data_type})
        if data_type == "int"
        else are_numbers({text: data_type})
    )
    return F.expr(f"IF({is_valid}, try_cast({text} AS {data_type}), NULL)")


def format_decimal(column: str, data_type: str) -> Column:
    """Format a "float" or "double" column as its shortest decimal string, without an exponent."""
    text = f"string({column})"
    # In scientific notation, Java 17 may also print more digits than a round trip needs.
    candidates = [
        f"format_string('%.{digits - 1}e', {column})"
        for digits in _CANDIDATE_PRECISIONS[data_type]
    ]
    lossless = [
        f"IF({data_type}({candidate}) = {column}, {candidate}, NULL)"
        for candidate in candidates
    ]
    shortest = f"double(coalesce({', '.join(lossless)}, {text}))"
    fixed_point = f"format_number({shortest}, '0.0{'#' * _MAX_DECIMALS}')"
    return F.expr(f"IF(contains({text}, 'E'), {fixed_point}, {text})")


def device_token(device_id: Column | str, device_type: Column | str) -> Column:
    """Build the `id_type` token that identifies a device in household maps and flag writes."""
    return F.concat(device_id, F.lit("_"), empty_if_null(device_type))


def token_id(token: Column | str) -> Column:
    """Extract the id from an `id` or `id_type` token; null if it is empty."""
    return null_if_empty(F.substring_index(token, "_", 1))
