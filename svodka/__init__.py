"""svodka: collection, consolidation and analytics of company data on Spark.

The library lands raw files and event streams as typed tables, merges the
records of many source systems into consistent datasets and reports on them
with grouped summaries, rankings, trends and event-time windows.

Every job is a plain function over Spark DataFrames.  The work is declared
with the DataFrame API so Catalyst prunes columns, pushes filters into the
Parquet scan and picks join strategies; Python runs inside tasks only where
Spark has no built-in (HTML parsing, Unicode normalisation).
"""

__all__ = ["session"]
