"""Geospatial health reports. `modems` is the output of `house_modems`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.functions.geo import has_valid_coordinates
from plantwatch.functions.rules import is_mostly_red
from plantwatch.operators.devices import households, with_coordinates
from plantwatch.operators.health import compute_house_counts, with_house_values
from plantwatch.operators.proximity import proximity_clusters

ZOOM_LEVELS = (10, 100, 1000)


def build_health_grid(
    modems: DataFrame, devices: DataFrame, zoom_levels: Sequence[int] = ZOOM_LEVELS
) -> DataFrame:
    """Count total, reporting and red households per grid cell at each zoom (cells per degree)."""
    households_by_zoom = _get_located_households(modems, devices).withColumn(
        "cells_per_degree", F.explode(F.lit(list(zoom_levels)))
    )
    return households_by_zoom.groupBy(
        "cells_per_degree",
        F.expr("int(floor(latitude * cells_per_degree)) AS cell_y"),
        F.expr("int(floor(longitude * cells_per_degree)) AS cell_x"),
    ).agg(
        F.expr("count(*) AS households"),
        F.expr("count(is_red) AS reporting_households"),
        F.expr("count_if(is_red) AS red_households"),
    )


def cluster_red_households(
    modems: DataFrame, devices: DataFrame, radius_metres: float = 100
) -> DataFrame:
    """Cluster red households by linking those within `radius_metres` of each other."""
    red_households = _get_located_households(modems, devices).filter("is_red")
    return proximity_clusters(red_households, radius_metres).withColumnRenamed(
        "id", "household_id"
    )


def _get_located_households(modems: DataFrame, devices: DataFrame) -> DataFrame:
    """Return households with valid coordinates; `is_red` is null if the house has no readings."""
    located = with_coordinates(households(devices)).filter(has_valid_coordinates())
    house_flags = compute_house_counts(modems).select(
        "hse_id", is_mostly_red().alias("is_red")
    )
    return with_house_values(located, house_flags)
