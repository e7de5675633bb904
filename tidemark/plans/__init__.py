"""End-to-end reports and jobs, with one package per domain.

In each package, ``reports`` processes historical data in batch, ``jobs`` processes streams and
stored tables, ``queries`` runs both over a directory of Parquet tables, and ``expected_sql``
defines the expected results in plain DuckDB SQL for the tests.
"""
