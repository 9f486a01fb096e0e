"""Query commands. Each prints the first rows of its result, or writes all rows as Parquet."""

from argparse import Namespace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from plantwatch.cli.options import (
    DATABASE,
    SETTINGS,
    WAREHOUSE,
    Command,
    database_from_args,
    location,
    option,
    key_value_option,
    register,
    parse_settings,
)
from plantwatch.cli.streams import JOBS, create_job
from plantwatch.jobs.lookup import query_as_text
from plantwatch.plans.catalog import QUERIES
from plantwatch.reports import bank, dashboard
from plantwatch.storage.warehouse import Warehouse

COMMANDS: list[Command] = []
command = partial(register, COMMANDS)

_OUTPUT_OPTIONS = (
    option(
        "--output", "write all rows to this new folder as Parquet instead of printing"
    ),
    option("--rows", "how many rows to print", type=int, default=100),
)
_MAP_QUERIES = {
    "lines": dashboard.map_lines,
    "route": dashboard.routes_to_root,
    "routes-from-below": dashboard.routes_from_below,
    "edges": dashboard.subtree_edges,
}


@command(
    option("device_id", "the id, exactly as in the topology"),
    option("--drawing", "what to draw", choices=_MAP_QUERIES, default="lines"),
    WAREHOUSE,
    *_OUTPUT_OPTIONS,
)
def device_map(spark: SparkSession, args: Namespace) -> None:
    """Query one device's map, routes or subtree from the paths stored in the lookup table."""
    lookup = Warehouse(spark, args.warehouse).lookup.read()
    _write_or_show(
        _MAP_QUERIES[args.drawing](
            *dashboard.prepare_device_request(lookup, args.device_id)
        ),
        args,
    )


@command(
    option("device_id", "the id, exactly as in the topology"),
    option(
        "--relatives", "list its ancestors and descendants too", action="store_true"
    ),
    WAREHOUSE,
    *_OUTPUT_OPTIONS,
)
def device(spark: SparkSession, args: Namespace) -> None:
    """Look up one device in the lookup table."""
    query_fn = dashboard.explore_device if args.relatives else dashboard.answer_request
    _write_or_show(
        query_fn(Warehouse(spark, args.warehouse).lookup.read(), args.device_id), args
    )


@command(
    option("statement", "a query on lookup, household_info, topology_flags or bank"),
    key_value_option("--bind", "the text for a :NAME marker in the query"),
    WAREHOUSE,
    *DATABASE,
    *_OUTPUT_OPTIONS,
)
def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query on the warehouse or a database, casting all values to trimmed strings."""
    warehouse = Warehouse(spark, args.warehouse)
    _write_or_show(
        query_as_text(
            warehouse, args.statement, dict(args.bind), database_from_args(args)
        ),
        args,
    )


@command(
    option("job", "the streaming job", choices=JOBS),
    WAREHOUSE,
    SETTINGS,
    *_OUTPUT_OPTIONS,
)
def result(spark: SparkSession, args: Namespace) -> None:
    """Show a streaming job's current output, even while it is running."""
    _write_or_show(create_job(JOBS[args.job], spark, args).result(), args)


@command(
    option("name", "one of: %(choices)s", choices=QUERIES, metavar="NAME"),
    location("--data", "a data folder with the raw inputs as Parquet"),
    SETTINGS,
    *_OUTPUT_OPTIONS,
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a data folder."""
    query_fn = QUERIES[args.name]
    _write_or_show(
        query_fn(spark, args.data, **parse_settings(query_fn, args.set)), args
    )


@command(
    option(
        "--max-age", "count the ages below this", type=int, default=bank.DEFAULT_MAX_AGE
    ),
    option(
        "--marital",
        "count all ages of this status instead",
        choices=bank.MARITAL_STATUSES,
    ),
    WAREHOUSE,
    *_OUTPUT_OPTIONS,
)
def bank_ages(spark: SparkSession, args: Namespace) -> None:
    """Count the accounts in the bank table by age."""
    Warehouse(spark, args.warehouse).register_views()
    if args.marital:
        _write_or_show(bank.count_ages_by_marital(spark, args.marital), args)
    else:
        _write_or_show(bank.count_ages_below(spark, args.max_age), args)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)
