"""Pay differences between departments at equal job title and tenure."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESULT = "department string, employees bigint, pay_ratio double, adjusted_pay_ratio double"


def fit_pay(department: np.ndarray, title: np.ndarray, n: np.ndarray, tenure: np.ndarray, tenure_squares: np.ndarray,
            pay: np.ndarray, tenure_pay: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Least squares for pay = D(department) + J(title) + c * tenure, from sums per (department, title): D, J and c.

    Tenure is freed of what department and title explain of it first; if nothing
    is left, the data don't determine c and it is 0.
    """
    departments, titles = department.max() + 1, title.max() + 1
    counts = np.zeros((departments, titles))
    np.add.at(counts, (department, title), n)
    normal = np.block([[np.diag(counts.sum(1)), counts], [counts.T, np.diag(counts.sum(0))]])
    by_label = [np.concatenate([np.bincount(department, x, departments), np.bincount(title, x, titles)]) for x in (tenure, pay)]
    inverse = np.linalg.pinv(normal, hermitian=True)
    of_tenure, of_pay = (inverse @ x for x in by_label)
    left = tenure_squares.sum() - of_tenure @ by_label[0]
    c = (tenure_pay.sum() - of_tenure @ by_label[1]) / left if left > 1e-9 * max(1.0, tenure_squares.sum()) else 0.0
    labels = of_pay - c * of_tenure
    return labels[:departments], labels[departments:], float(c)


def _groups(department: np.ndarray, title: np.ndarray) -> np.ndarray:
    """A group number per department: the same for those that titles connect."""
    group = np.arange(department.max() + 1)
    while True:
        lowest = np.full(title.max() + 1, len(group))
        np.minimum.at(lowest, title, group[department])
        new = group.copy()
        np.minimum.at(new, department, lowest[title])
        if (new == group).all():
            return group
        group = new


def adjusted_pay(silver: DataFrame) -> DataFrame:
    """Per department: mean pay against its group's, as it is and with job title and tenure taken into account.

    The employees are added up per department and title; only these sums, one row
    per pair of labels in use, reach the least-squares fit.
    """
    y, t = F.log("salary"), F.col("tenure_years").cast("double")
    cells = silver.groupBy("department", "job_title").agg(
        F.count("*").alias("n"), F.sum(t).alias("t"), F.sum(t * t).alias("tt"), F.sum(y).alias("y"), F.sum(t * y).alias("ty")).toPandas()
    if not len(cells):
        return silver.sparkSession.createDataFrame([], RESULT)
    department, names = pd.factorize(cells.department, use_na_sentinel=False)
    title, _ = pd.factorize(cells.job_title, use_na_sentinel=False)
    d, _, _ = fit_pay(department, title, *(cells[c].to_numpy(float) for c in ("n", "t", "tt", "y", "ty")))
    n, total = (np.bincount(department, cells[c], len(names)) for c in ("n", "y"))
    group = _groups(department, title)
    mean = lambda values: (np.bincount(group, values * n) / np.maximum(np.bincount(group, n), 1))[group]
    raw = total / n
    ratios = np.exp(raw - mean(raw)), np.exp(d - mean(d))
    return silver.sparkSession.createDataFrame(
        [(None if pd.isna(name) else name, int(k), float(a), float(b)) for name, k, a, b in zip(names, n, *ratios)], RESULT)
