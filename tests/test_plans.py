"""Physical plans: pruned scans, one aggregation shuffle, counters in the final stage, pushed filters."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from pyspark.sql import functions as F

from hrlake.operators import reports as R
from hrlake.plans import layers as L
from hrlake.plans.jobs import silver
from hrlake.sources.tables import read_staff_records

RUN_TS = dt.datetime(2026, 5, 3, 6, 0, tzinfo=dt.timezone.utc)


def plan_text(df) -> str:
    """The physical plan as ``explain()`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_report_reads_only_needed_columns_and_shuffles_once(spark, data_dir):
    report = R.department_report(silver(spark, str(data_dir / "sf0.001")), RUN_TS)
    text = plan_text(report)
    scan = [line for line in text.splitlines() if "FileScan parquet" in line or "Scan parquet" in line]
    assert scan, text
    assert "record_id" not in scan[0] and "source_file" not in scan[0] and "email" not in scan[0]
    assert text.count("hashpartitioning(") == 1     # partial -> final aggregate by department
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_silver_counters_sit_after_the_clustering_exchange(spark, data_dir):
    write = L.silver_write(read_staff_records(spark, str(data_dir / "sf0.001")), dt.date(2026, 5, 3), RUN_TS)
    text = plan_text(write.df)
    assert text.index("CollectMetrics") < text.index("Exchange")   # printed top-down: metrics above the shuffle


def test_filters_reach_the_parquet_scan(spark, data_dir, lake):
    from hrlake.plans.incremental import HISTORY, merge_history

    merge_history(lake, read_staff_records(spark, str(data_dir / "sf0.001")))
    at = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    valid = lake.read(HISTORY).filter(F.col("valid_from") <= F.lit(at))
    assert "PushedFilters: [IsNotNull(valid_from), LessThanOrEqual(valid_from" in plan_text(valid)
