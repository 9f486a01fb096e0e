"""Batch job that loads the tutorial's bank file."""

from pyspark.sql import DataFrame

from plantwatch.concurrency import run_concurrently
from plantwatch.reports.bank import get_bank_accounts, parse_bank_lines
from plantwatch.storage.warehouse import Warehouse


def load_bank(warehouse: Warehouse, lines: DataFrame) -> None:
    """Store the accounts and register the `bank` view. Drop headers and quarantine bad lines."""
    parsed = parse_bank_lines(lines)
    accounts, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.bank.replace(get_bank_accounts(parsed)),
        lambda: warehouse.quarantine("bank_lines").append(
            parsed.filter("kind = 'bad'")
        ),
    )
    accounts.createOrReplaceTempView("bank")
