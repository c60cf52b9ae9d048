"""Defaults shared by the jobs: the feed's reporting calendar and each job's lake."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from hrlake.sinks.lake import Lake

# The feed's standard reporting date and run stamp; reruns with them are reproducible.
REPORTING_DATE = dt.date(2026, 5, 3)
REPORTING_RUN_TS = dt.datetime(2026, 5, 3, 6, 0, 0, tzinfo=dt.timezone.utc)
# Moment of the point-in-time headcount.
HEADCOUNT_AT = dt.datetime(2026, 3, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def job_lake(spark: SparkSession, source_dir: str, lake: Lake | None, purpose: str = "records") -> Lake:
    """The given lake, or the default lake of ``source_dir`` for this purpose."""
    return lake if lake is not None else Lake.for_source(spark, source_dir, purpose)
