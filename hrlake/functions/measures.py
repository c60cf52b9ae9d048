"""Aggregate building blocks shared by every workforce report.

Reports are computed in two steps. ``partial_measures`` aggregates silver rows
into combinable columns (counts, sums, minima, maxima) by any set of keys;
``merge_measures`` re-aggregates such partials by fewer keys; the ``mean_*`` and
``safe_percent`` finishers turn the merged columns into the rounded report values.
Batch reports and streaming reports use the same finishers, so both give the
same numbers, and the partial step is a map-side combinable hash aggregate that
stays small whatever the input size or key skew.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names of the partial columns, in a fixed order.
PARTIAL_COLUMNS = ["n", "n_active", "n_inactive", "salary_sum", "salary_min", "salary_max", "tenure_sum"]

HUNDRED = Decimal("100.0")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def partial_measures(salary: str = "salary", tenure: str = "tenure_years",
                     active: str = "is_active") -> list[Column]:
    """Combinable aggregates over silver rows."""
    return [
        F.count(F.lit(1)).alias("n"),
        conditional_count(F.col(active) == F.lit(True)).alias("n_active"),
        conditional_count(F.col(active) == F.lit(False)).alias("n_inactive"),
        F.sum(F.col(salary).cast("double")).alias("salary_sum"),
        F.min(salary).alias("salary_min"),
        F.max(salary).alias("salary_max"),
        F.sum(tenure).alias("tenure_sum"),
    ]


def merge_measures() -> list[Column]:
    """Re-aggregate partial columns produced by ``partial_measures``."""
    return [
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n"),
        F.coalesce(F.sum("n_active"), F.lit(0)).cast("long").alias("n_active"),
        F.coalesce(F.sum("n_inactive"), F.lit(0)).cast("long").alias("n_inactive"),
        F.sum("salary_sum").alias("salary_sum"),
        F.min("salary_min").alias("salary_min"),
        F.max("salary_max").alias("salary_max"),
        F.sum("tenure_sum").alias("tenure_sum"),
    ]


def conditional_count(cond: Column) -> Column:
    """Rows where ``cond`` is true; 0 when there are none."""
    return F.count_if(cond)


def distinct_count(c: Column | str) -> Column:
    """Exact number of distinct non-NULL values."""
    return F.count_distinct(_col(c))


def rounded_stat(fn, c: Column | str, precision: int = 15, scale: int = 2) -> Column:
    """``fn`` (an aggregate such as ``F.avg``, ``F.min``, ``F.max``) of ``c``, 0 when NULL,
    rounded half-up to ``scale`` places, as decimal(precision, scale)."""
    return F.round(F.coalesce(fn(_col(c)), F.lit(0)), scale).cast(f"decimal({precision},{scale})")


def global_stats(df, measures: list[Column]):
    """Whole-table aggregate with a row count: always exactly one row, also for empty input."""
    return df.agg(F.count(F.lit(1)).alias("row_count"), *measures)


def grouped_stats(df, keys: list[str], measures: list[Column]):
    """Headcount (``row_count``) and ``measures`` per combination of ``keys``.

    A hash aggregate with map-side partial aggregation: one shuffle of at most
    one partial row per key per task.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"), *measures)


def mean_money(total: Column | str, n: Column | str) -> Column:
    """Mean of a double total over ``n`` rows, rounded half-up to 2 places; 0 when empty."""
    avg = F.when(_col(n) > 0, _col(total) / _col(n))
    return F.round(F.coalesce(avg, F.lit(0.0)), 2).cast("decimal(15,2)")


def rounded_money(value: Column | str) -> Column:
    """A minimum or maximum salary, rounded half-up to 2 places; 0 when NULL."""
    return F.round(F.coalesce(_col(value), F.lit(0.0).cast("float")), 2).cast("decimal(15,2)")


def mean_years(total: Column | str, n: Column | str) -> Column:
    """Mean of a decimal(20,2) total over ``n`` rows as Spark's decimal average.

    The quotient is rounded half-up to 6 places (the type of a decimal(10,2)
    average) and then to 2 places; 0 when empty.
    """
    avg = F.when(_col(n) > 0, (_col(total) / _col(n).cast("decimal(20,0)")).cast("decimal(14,6)"))
    return F.round(F.coalesce(avg, F.lit(Decimal("0"))), 2).cast("decimal(10,2)")


def safe_percent(part: Column | str, whole: Column | str) -> Column:
    """``part`` as a percentage of ``whole``, half-up to 2 places; NULL for a zero whole.

    Decimal arithmetic gives decimal(27,2) for two bigint counts.
    """
    return F.round(_col(part) * F.lit(HUNDRED) / F.nullif(_col(whole), F.lit(0)), 2)
