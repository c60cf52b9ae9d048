"""Workforce counts that can be shared: no published group is small enough to point at a person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrlake.operators.lineage import checkpoint

ATTRIBUTES = ["department", "location", "job_title", "salary_band", "tenure_category"]
#: Attributes in the order in which they are hidden from groups that are still too small.
HIDDEN_IN_TURN = ["job_title", "location", "salary_band", "tenure_category"]


def anonymous_groups(employees: DataFrame, smallest: int = 10) -> DataFrame:
    """Groups of at least ``smallest`` employees by as many attributes as their size allows.

    Groups by all attributes come first. Who is in too small a group is grouped
    again with one more attribute hidden (null), down to the department alone;
    whoever is left then is withheld. Employees are counted once, and every
    further level adds up the counts of the one before.
    """
    shown = list(ATTRIBUTES)
    groups = checkpoint(employees.groupBy(*shown).agg(F.count(F.lit(1)).alias("employees")))
    released = groups.where(F.col("employees") >= smallest)
    for hidden in HIDDEN_IN_TURN:
        shown.remove(hidden)
        groups = groups.where(F.col("employees") < smallest).groupBy(*shown).agg(F.sum("employees").alias("employees"))
        released = released.unionByName(groups.where(F.col("employees") >= smallest), allowMissingColumns=True)
    return released.select(*ATTRIBUTES, "employees")
