"""Queries from the notebook tutorial on the bank dataset."""

from pyspark.sql import DataFrame, SparkSession

from plantwatch.jobs.bank import load_bank
from plantwatch.plans.inputs import Inputs
from plantwatch.reports import bank


def bank_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bank file and return the typed accounts, registered for SQL as `bank`.

    One row per account line. Header lines are dropped wherever they appear, and other malformed
    lines are quarantined.
    """
    data = Inputs(spark, data_dir)
    load_bank(data.new_warehouse(), data.table("bank_lines"))
    return spark.table("bank")


def bank_ages_below(spark: SparkSession, data_dir: str, max_age: int = 35) -> DataFrame:
    """Count accounts per age below the default limit, and below `max_age`.

    One row per limit and age, in ascending order. The limits are bound as parameters, never
    interpolated into the SQL.
    """
    _register_accounts(Inputs(spark, data_dir))
    return bank.count_ages_below(spark, bank.DEFAULT_MAX_AGE, max_age)


def bank_ages_by_marital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts per age for each marital status that the form offers.

    One row per status and age, in ascending order. Other statuses are excluded.
    """
    _register_accounts(Inputs(spark, data_dir))
    return bank.count_ages_by_marital(spark, *bank.MARITAL_STATUSES)


def _register_accounts(data: Inputs) -> None:
    parsed = bank.parse_bank_lines(data.table("bank_lines"))
    bank.get_bank_accounts(parsed).createOrReplaceTempView("bank")
