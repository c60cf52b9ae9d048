"""Column expressions that clean and enrich one employee record.

All are built-in Spark expressions, so a whole silver row is computed inside
one whole-stage-codegen projection with no Python on the executors.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Salary bands: (upper bound, exclusive; label), checked in order after the
# "Not Specified" test for a missing or zero salary. The last label has no bound.
SALARY_BANDS = [
    (400000, "Entry Level (< R400k)"),
    (700000, "Mid Level (R400k-R700k)"),
    (1000000, "Senior (R700k-R1M)"),
    (1300000, "Executive (R1M-R1.3M)"),
]
TOP_SALARY_BAND = "C-Suite (>= R1.3M)"
NO_SALARY_BAND = "Not Specified"
# Business order of the salary bands in reports; other labels sort after them.
SALARY_BAND_ORDER = [label for _, label in SALARY_BANDS] + [TOP_SALARY_BAND]

# Tenure categories: (upper bound in whole days, exclusive; label); the last has no bound.
TENURE_CATEGORIES = [(730, "Entry Level"), (1825, "Mid Level")]
TOP_TENURE_CATEGORY = "Senior Level"
TENURE_ORDER = [label for _, label in TENURE_CATEGORIES] + [TOP_TENURE_CATEGORY]

# Defaults for missing organisational values in silver.
SILVER_DEFAULTS = {
    "department": "Unknown",
    "job_title": "Not Specified",
    "location": "Unknown",
    "status": "Unknown",
}

DAYS_PER_YEAR = Decimal("365.25")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _date(as_of: dt.date | str | Column) -> Column:
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))


def full_name(first: Column | str, last: Column | str) -> Column:
    """``first last``; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def normalize_email(email: Column | str) -> Column:
    """Remove leading and trailing spaces (U+0020 only) and lower-case."""
    return F.lower(F.trim(_col(email)))


def with_default(name: str, defaults: dict[str, str] = SILVER_DEFAULTS) -> Column:
    """The named column with its default label for NULLs."""
    return F.coalesce(F.col(name), F.lit(defaults[name])).alias(name)


def fill_defaults(df, defaults: dict[str, str] = SILVER_DEFAULTS):
    """Replace NULLs in the named columns by their default labels."""
    return df.select(*[
        with_default(c, defaults) if c in defaults else F.col(c)
        for c in df.columns
    ])


def normalize_salary(salary: Column | str) -> Column:
    """NULL salary becomes 0; the result is FLOAT."""
    return F.coalesce(_col(salary), F.lit(0)).cast("float")


def salary_band(salary: Column | str, bands=SALARY_BANDS, top: str = TOP_SALARY_BAND,
                missing: str = NO_SALARY_BAND) -> Column:
    """Band label from the raw (input) salary; the first matching band wins."""
    s = _col(salary)
    expr = F.when(s.isNull() | (s == 0), F.lit(missing))
    for bound, label in bands:
        expr = expr.when(s < bound, F.lit(label))
    return expr.otherwise(F.lit(top))


def tenure_days(hire_date: Column | str, as_of) -> Column:
    """Whole days from hire date to ``as_of``."""
    return F.datediff(_date(as_of), _col(hire_date))


def tenure_years(hire_date: Column | str, as_of) -> Column:
    """Days / 365.25 rounded half-up to 2 places, at least 0, as decimal(10,2).

    A NULL hire date yields 0.00, because ``greatest`` skips NULL.
    """
    years = F.round(tenure_days(hire_date, as_of) / F.lit(DAYS_PER_YEAR), 2)
    return F.greatest(years, F.lit(Decimal("0.0"))).cast("decimal(10,2)")


def tenure_category(hire_date: Column | str, as_of, categories=TENURE_CATEGORIES,
                    top: str = TOP_TENURE_CATEGORY) -> Column:
    """Category from whole days, never from the rounded years.

    A NULL hire date falls through to the top category.
    """
    days = tenure_days(hire_date, as_of)
    expr = None
    for bound, label in categories:
        expr = F.when(days < bound, F.lit(label)) if expr is None else expr.when(days < bound, F.lit(label))
    return expr.otherwise(F.lit(top))


def active_flag(status: Column | str) -> Column:
    """True when the status is ``active`` in any letter case; NULL gives false."""
    return F.lower(_col(status)).eqNullSafe(F.lit("active"))


def order_rank(c: Column | str, labels) -> Column:
    """1-based position of a label in ``labels``; unlisted labels rank last."""
    expr = None
    for i, label in enumerate(labels, start=1):
        cond = _col(c) == F.lit(label)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(len(labels) + 1))
