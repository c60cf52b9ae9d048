"""Workforce analytics on Spark: bronze, silver and gold employee tables.

Raw employee records (delivered files, landed JSON lines or a synthetic
generator) are cleaned and enriched under row-level quality rules into silver,
and summarised into gold reports, in batch or with Structured Streaming.
"""

__version__ = "0.1.0"
