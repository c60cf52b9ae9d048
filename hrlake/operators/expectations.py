"""Row-level quality rules: fail the run, drop the row, or warn and keep it.

A rule is a name, a boolean predicate and an action. A row violates a rule when
the predicate is false **or NULL**. Rules work on any DataFrame whose columns
the predicates name; the silver rules are built by ``silver_rules``.

Everything here is a plain ``filter`` / ``observe`` / ``agg`` over built-in
expressions, so rule checks run inside the scan's codegen stage and their
counters travel to the driver as a handful of numbers, never as rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FAIL, DROP, WARN = "fail", "drop", "warn"


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: Column
    action: str

    def violation(self) -> Column:
        """True when the row breaks the rule; a NULL predicate is a violation."""
        return ~F.coalesce(self.predicate, F.lit(False))


def silver_rules(as_of: dt.date | Column | None = None, columns: dict[str, Column] | None = None) -> list[Rule]:
    """The eight rules of the silver layer, in their declared order.

    ``as_of`` is the reporting date that bounds hire dates; ``None`` means the
    current date of the query. ``columns`` maps a rule column name to another
    column expression, to judge the rules on differently named columns.
    """
    today = F.current_date() if as_of is None else (as_of if isinstance(as_of, Column) else F.lit(as_of))
    mapped = columns or {}

    def c(name: str) -> Column:
        return mapped.get(name, F.col(name))

    return [
        Rule("valid_employee_id", c("employee_id").isNotNull() & (c("employee_id") != ""), FAIL),
        Rule("valid_name", c("first_name").isNotNull() & c("last_name").isNotNull(), DROP),
        Rule("valid_department", c("department").isNotNull(), DROP),
        Rule("valid_salary", c("salary") > 0, DROP),
        Rule("valid_hire_date", c("hire_date").isNotNull() & (c("hire_date") <= today), DROP),
        Rule("valid_location", c("location").isNotNull(), DROP),
        Rule("valid_email_format", c("email").like("%@%.%"), WARN),
        Rule("reasonable_salary_range", c("salary").between(250000, 2000000), WARN),
    ]


def _of(rules: list[Rule], action: str) -> list[Rule]:
    return [r for r in rules if r.action == action]


def keep_condition(rules: list[Rule]) -> Column:
    """True when no drop rule is violated."""
    cond = F.lit(True)
    for r in _of(rules, DROP):
        cond = cond & F.coalesce(r.predicate, F.lit(False))
    return cond


def guarded_keep_condition(rules: list[Rule]) -> Column:
    """A filter condition that raises on any fail-rule violation, else keeps by the drop rules.

    The raise sits in the same CASE as the keep test, so it cannot be pruned
    away or skipped for rows that a drop rule would remove.
    """
    keep = keep_condition(rules)
    fails = _of(rules, FAIL)
    if not fails:
        return keep
    expr = None
    for r in fails:
        msg = F.lit(f"quality rule {r.name} failed")
        expr = F.when(r.violation(), F.raise_error(msg)) if expr is None else expr.when(
            r.violation(), F.raise_error(msg))
    return expr.otherwise(keep)


def expect_or_fail(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Abort the query if any row violates a fail rule; other rules are ignored."""
    fails = _of(rules, FAIL)
    return df.filter(guarded_keep_condition(fails)) if fails else df


def expect_or_drop(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Remove rows that violate any drop rule."""
    return df.filter(keep_condition(rules))


def violated(rules: list[Rule], action: str | None = None) -> Column:
    """Array of the names of violated rules (optionally of one action), in rule order."""
    chosen = rules if action is None else _of(rules, action)
    names = [F.when(r.violation(), F.lit(r.name)) for r in chosen]
    if not names:
        return F.array().cast("array<string>")
    return F.filter(F.array(*names), lambda x: x.isNotNull())


def expect_or_warn(df: DataFrame, rules: list[Rule], column: str | None = None,
                   metrics_name: str | None = None) -> DataFrame:
    """Keep every row; optionally list violated warn rules in ``column``.

    With ``metrics_name`` the per-rule failure counts are attached with
    ``observe`` and can be read from the query's observed metrics.
    """
    out = df
    if metrics_name:
        out = out.observe(metrics_name, *[F.count_if(r.violation()).alias(r.name) for r in _of(rules, WARN)])
    if column:
        out = out.withColumn(column, violated(rules, WARN))
    return out


def metric_columns(rules: list[Rule]) -> list[Column]:
    """Row count and one failure count per rule, for ``observe`` or ``agg``."""
    return [F.count(F.lit(1)).alias("rows")] + [F.count_if(r.violation()).alias(r.name) for r in rules]


def metrics_rows(counts: dict, rules: list[Rule]) -> list[tuple]:
    """(rule, action, passed, failed) tuples from observed counters."""
    total = int(counts.get("rows", 0) or 0)
    return [(r.name, r.action, total - int(counts.get(r.name, 0) or 0), int(counts.get(r.name, 0) or 0))
            for r in rules]


def expectation_metrics(df: DataFrame, rules: list[Rule], prefix: str = "") -> DataFrame:
    """Passed and failed counts per rule, one row per rule, in rule order.

    One scan and one global aggregate; the per-rule counts are turned into rows
    with ``stack`` on the single aggregated row.
    """
    agg = df.agg(F.count(F.lit(1)).alias("rows"),
                 *[F.count_if(r.violation()).alias(f"f{i}") for i, r in enumerate(rules)])
    pairs = ", ".join(f"{i}, '{r.name}', '{r.action}', f{i}" for i, r in enumerate(rules))
    stacked = agg.selectExpr("rows", f"stack({len(rules)}, {pairs}) as (rule_order, rule, action, failed)")
    return stacked.select(
        F.col("rule_order"), F.col("rule"), F.col("action"),
        (F.col("rows") - F.col("failed")).cast("long").alias("passed"),
        F.col("failed").cast("long").alias("failed"),
    )
