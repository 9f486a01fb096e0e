"""Predefined queries: each takes a SparkSession and a data directory and returns a DataFrame.

A query runs jobs and reports on the tables of `sources.dataset`, and stores anything they write in
a new scratch directory. Each module has a companion `<module>_sql` with reference DuckDB SQL that
computes the same results directly from their definitions; the tests compare the two.
"""
