"""Gold reports over silver employee rows.

Each report is ``partials -> finish``: silver rows are first combined by the
report's keys with ``partial_measures`` (a hash aggregate with map-side
combine, so a hot key costs one partial row per task), then ``finish_*`` merges
the partials and computes rounded values. The finishers also accept partials
computed elsewhere, for example by a streaming aggregation, at any finer
grain, which is how streaming reports reuse the batch code.

Shares of the whole workforce use an unpartitioned window, applied only to the
aggregated rows (a few per label), never to employee rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hrlake.functions import enrich as E
from hrlake.functions import measures as M
from hrlake.operators.clean import stamp
from hrlake.operators.lineage import checkpoint


# Grain of the shared partial aggregate: every key any of the five reports needs.
REPORT_GRAIN = ["department", "location", "salary_band", "tenure_category", "status", "is_active"]


def partials(silver: DataFrame, keys: list[str]) -> DataFrame:
    """Combinable measures of silver rows grouped by ``keys``."""
    return silver.groupBy(*keys).agg(*M.partial_measures())


def _merged(p: DataFrame, keys) -> DataFrame:
    return p.groupBy(*keys).agg(*M.merge_measures())


def _ts(run_ts: dt.datetime | None):
    return stamp(run_ts).alias("report_generated_at")


def finish_summary(p: DataFrame, run_ts: dt.datetime | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """One row of workforce KPIs from partials that include department and location, or one for each value of ``by``."""
    row = p.groupBy(*by).agg(*M.merge_measures(),
                M.distinct_count("department").alias("total_departments"),
                M.distinct_count("location").alias("total_locations"))
    return row.select(
        *by,
        F.col("n").alias("total_employees"),
        F.col("n_active").alias("active_employees"),
        (F.col("n") - F.col("n_active")).alias("inactive_employees"),
        M.safe_percent("n_active", "n").alias("retention_rate_pct"),
        M.mean_money("salary_sum", "n").alias("avg_salary_zar"),
        M.mean_years("tenure_sum", "n").alias("avg_tenure_years"),
        F.col("total_departments").cast("long").alias("total_departments"),
        F.col("total_locations").cast("long").alias("total_locations"),
        _ts(run_ts),
    )


def summary_report(silver: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Executive summary: always exactly one row, also for empty input."""
    return finish_summary(partials(silver, ["department", "location"]), run_ts)


def finish_breakdown(p: DataFrame, key: str, run_ts: dt.datetime | None = None,
                     default: str | None = "Unknown", with_stamp: bool = True) -> DataFrame:
    """Headcount, retention, salary range and tenure per value of one key.

    NULL keys are labelled ``default`` before grouping. Ordered by headcount,
    largest first, then by key.
    """
    keyed = p.withColumn(key, F.coalesce(F.col(key), F.lit(default))) if default is not None else p
    m = _merged(keyed, [key])
    cols = [
        F.col(key),
        F.col("n").alias("employee_count"),
        F.col("n_active").alias("active_count"),
        F.col("n_inactive").alias("inactive_count"),
        M.safe_percent("n_active", "n").alias("retention_rate_pct"),
        M.mean_money("salary_sum", "n").alias("avg_salary_zar"),
        M.rounded_money("salary_min").alias("min_salary_zar"),
        M.rounded_money("salary_max").alias("max_salary_zar"),
        M.mean_years("tenure_sum", "n").alias("avg_tenure_years"),
    ]
    if with_stamp:
        cols.append(_ts(run_ts))
    return order_by_count(m.select(*cols), "employee_count", [key])


def department_report(silver: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Per department: headcount, active and inactive counts, retention, pay range, tenure."""
    return finish_breakdown(partials(silver, ["department"]), "department", run_ts)


def location_report(silver: DataFrame) -> DataFrame:
    """Per office location, the measures of the department report."""
    return finish_breakdown(partials(silver, ["location"]), "location", with_stamp=False)


def job_title_report(silver: DataFrame) -> DataFrame:
    """Per job title, the measures of the department report."""
    return finish_breakdown(partials(silver, ["job_title"]), "job_title", default="Not Specified",
                            with_stamp=False)


def share_of_total(df: DataFrame, count_col: str, out: str) -> DataFrame:
    """Each row's ``count_col`` as a percentage of the column's grand total (2 places).

    An unpartitioned window: apply it to aggregated rows (a few per label), never
    to employee rows.
    """
    total = F.sum(count_col).over(Window.partitionBy())
    return df.withColumn(out, M.safe_percent(F.col(count_col), total))


def order_by_count(df: DataFrame, count_col: str, keys: list[str]) -> DataFrame:
    """Largest group first; ties broken by the keys."""
    return df.orderBy(F.col(count_col).desc(), *[F.col(k).asc() for k in keys])


def order_by_labels(df: DataFrame, col: str, labels: list[str]) -> DataFrame:
    """Rows in the business order of ``labels``; unlisted labels last, by label."""
    return df.orderBy(E.order_rank(col, labels), F.col(col))


def _share_of_total(m: DataFrame) -> DataFrame:
    return share_of_total(m, "n", "percentage_of_workforce")


def finish_distribution(p: DataFrame, key: str, default: str, order_labels: list[str] | None,
                        run_ts: dt.datetime | None = None) -> DataFrame:
    """Headcount, active count, share of workforce, mean pay and tenure per label.

    Groups by the raw key and labels NULL with ``default`` afterwards. With
    ``order_labels`` rows follow that business order (unlisted labels last);
    otherwise by headcount, largest first.
    """
    m = _share_of_total(_merged(p, [key]))
    out = m.select(
        F.coalesce(F.col(key), F.lit(default)).alias(key),
        F.col("n").alias("employee_count"),
        F.col("n_active").alias("active_count"),
        F.col("percentage_of_workforce"),
        M.mean_money("salary_sum", "n").alias("avg_salary_zar"),
        M.mean_years("tenure_sum", "n").alias("avg_tenure_years"),
        _ts(run_ts),
    )
    return order_by_labels(out, key, order_labels)


def salary_distribution(silver: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Workforce by salary band, in business band order."""
    return finish_salary_distribution(partials(silver, ["salary_band"]), run_ts)


def finish_salary_distribution(p: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """The salary band report from partial measures keyed by salary_band (or finer)."""
    return finish_distribution(p, "salary_band", E.NO_SALARY_BAND, E.SALARY_BAND_ORDER, run_ts)


def tenure_distribution(silver: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Workforce by tenure category: entry, mid, senior."""
    return finish_tenure_distribution(partials(silver, ["tenure_category"]), run_ts)


def finish_tenure_distribution(p: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """The tenure category report from partial measures keyed by tenure_category (or finer)."""
    return finish_distribution(p, "tenure_category", "Unknown", E.TENURE_ORDER, run_ts)


def finish_status_report(p: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Headcount, share, pay and tenure per (status as typed, active flag)."""
    m = _share_of_total(_merged(p, ["status", "is_active"]))
    out = m.select(
        F.coalesce(F.col("status"), F.lit("Unknown")).alias("status"),
        F.coalesce(F.col("is_active"), F.lit(False)).alias("is_active"),
        F.col("n").alias("employee_count"),
        F.col("percentage_of_workforce"),
        M.mean_money("salary_sum", "n").alias("avg_salary_zar"),
        M.mean_years("tenure_sum", "n").alias("avg_tenure_years"),
        _ts(run_ts),
    )
    return order_by_count(out, "employee_count", ["status", "is_active"])


def status_report(silver: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Headcount, share, pay and tenure per employment status as typed, with its active flag."""
    return finish_status_report(partials(silver, ["status", "is_active"]), run_ts)


def gold_reports(silver: DataFrame, run_ts: dt.datetime | None = None) -> dict[str, DataFrame]:
    """All five reports, keyed by their table names."""
    return {
        "quality_summary_report": summary_report(silver, run_ts),
        "quality_by_department": department_report(silver, run_ts),
        "quality_salary_distribution": salary_distribution(silver, run_ts),
        "quality_tenure_distribution": tenure_distribution(silver, run_ts),
        "quality_employment_status": status_report(silver, run_ts),
    }


def finish_gold_reports(p: DataFrame, run_ts: dt.datetime | None = None) -> dict[str, DataFrame]:
    """All five reports from partials at ``REPORT_GRAIN`` (or finer)."""
    return {
        "quality_summary_report": finish_summary(p, run_ts),
        "quality_by_department": finish_breakdown(p, "department", run_ts),
        "quality_salary_distribution": finish_salary_distribution(p, run_ts),
        "quality_tenure_distribution": finish_tenure_distribution(p, run_ts),
        "quality_employment_status": finish_status_report(p, run_ts),
    }


# ---------------------------------------------------------------------------
# Cross-tabulations and cohorts
# ---------------------------------------------------------------------------

def department_location_matrix(silver: DataFrame) -> DataFrame:
    """Headcount, active count and mean pay per (department, location) pair present."""
    m = _merged(partials(silver, ["department", "location"]), ["department", "location"])
    return m.select(
        "department", "location",
        F.col("n").alias("employee_count"),
        F.col("n_active").alias("active_count"),
        M.mean_money("salary_sum", "n").alias("avg_salary_zar"),
    ).orderBy("department", "location")


def _mix_by_department(silver: DataFrame, key: str, with_tenure: bool) -> DataFrame:
    m = _merged(partials(silver, ["department", key]), ["department", key])
    dept_total = F.sum("n").over(Window.partitionBy("department"))
    cols = [
        F.col("department"), F.col(key),
        F.col("n").alias("employee_count"),
        F.col("n_active").alias("active_count"),
        M.safe_percent(F.col("n"), dept_total).alias("share_of_department_pct"),
        M.mean_money("salary_sum", "n").alias("avg_salary_zar"),
    ]
    if with_tenure:
        cols.append(M.mean_years("tenure_sum", "n").alias("avg_tenure_years"))
    return m.select(*cols).orderBy("department", key)


def band_by_department(silver: DataFrame) -> DataFrame:
    """Salary band mix inside each department, with each band's share of the department."""
    return _mix_by_department(silver, "salary_band", with_tenure=False)


def tenure_by_department(silver: DataFrame) -> DataFrame:
    """Tenure category mix inside each department, with share, mean pay and tenure."""
    return _mix_by_department(silver, "tenure_category", with_tenure=True)


def hire_cohort_report(silver: DataFrame) -> DataFrame:
    """Headcount, retention and mean pay per calendar year of hire."""
    keyed = silver.withColumn("hire_year", F.year("hire_date"))
    m = _merged(partials(keyed, ["hire_year"]), ["hire_year"])
    return m.select(
        F.col("hire_year").cast("int"),
        F.col("n").alias("employee_count"),
        F.col("n_active").alias("active_count"),
        M.safe_percent("n_active", "n").alias("retention_rate_pct"),
        M.mean_money("salary_sum", "n").alias("avg_salary_zar"),
    ).orderBy("hire_year")


# ---------------------------------------------------------------------------
# Approximate measures for very large record sets
# ---------------------------------------------------------------------------

def approx_headcount_by_department(silver: DataFrame, lg_entries: int = 14) -> DataFrame:
    """Exact record count and an estimate of distinct employees per department.

    Each department keeps a theta sketch of at most ``2 ** lg_entries`` hashes,
    merged map-side, so the cost does not grow with the number of employees.
    Up to that many ids the estimate is exact; beyond, it is well inside 5%.
    """
    sketch = F.theta_sketch_estimate(F.theta_sketch_agg("employee_id", lg_entries))
    return (silver.groupBy("department")
            .agg(F.count(F.lit(1)).alias("records"), F.coalesce(sketch, F.lit(0)).cast("long").alias("approx_employees"))
            .orderBy(F.col("records").desc(), "department"))


def pay_comparison(silver: DataFrame) -> DataFrame:
    """Each row's salary against the exact median of its job title.

    A title's salaries are combined as counts per value before the shuffle, so a
    common title costs no more than its distinct salaries.
    """
    titles = silver.groupBy(F.col("job_title").alias("_title")).agg(
        F.count(F.lit(1)).alias("title_employees"), F.percentile(F.col("salary").cast("double"), 0.5).alias("title_median"))
    return silver.join(titles, F.col("job_title").eqNullSafe(F.col("_title"))).select(
        "employee_id", "job_title", "salary", "title_employees", "title_median",
        F.try_divide(F.col("salary").cast("double"), F.col("title_median")).alias("compa_ratio"))


def salary_quantiles_by_department(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile salary per department.

    ``percentile_approx`` keeps a bounded quantile summary per group; its rank
    error is at most ``n / accuracy``, and it always returns an observed value.
    """
    q = F.percentile_approx("salary", [0.5, 0.9], accuracy)
    return silver.groupBy("department").agg(
        F.count(F.lit(1)).alias("records"), q.alias("q"),
    ).select(
        "department", "records",
        F.col("q")[0].cast("double").alias("salary_p50"),
        F.col("q")[1].cast("double").alias("salary_p90"),
    ).orderBy("department")
