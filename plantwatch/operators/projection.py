"""An optimizer barrier that prevents repeated evaluation of a projected expression."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(rows: DataFrame, name: str, expression: Column) -> DataFrame:
    """Like `withColumn`, but evaluate an expensive expression once even if later filters use it.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference, which would split every line a dozen times. A filter cannot be pushed below a
    generator whose output it references, so the value is emitted by a single-row generator.
    """
    return rows.withColumn(name, F.explode(F.array(expression)))
