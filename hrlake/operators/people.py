"""Which records describe the same person, whatever employee id they carry.

Records are linked by probability (Fellegi and Sunter): agreeing on a field says much if
its values are rarely shared by chance, and disagreeing says much if one person's records
seldom differ in it. How often unrelated records agree follows from how common each value
is; how often a person's own records agree is learned from candidate pairs by expectation
maximisation, over one row per pattern of agreement. The employee id is no evidence, so an
id shared by many people joins nobody, and one person with several ids is found.

Candidates share an e-mail address, or a hire date and one of the names. Sorted by their
other fields, each is compared with the one before it only, so a block of records makes
as many pairs as it has members.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hrlake.operators.lineage import checkpoint

FIELDS = ["first_name", "last_name", "email", "hire_date"]
BLOCKS = [["email"], ["last_name", "hire_date"], ["first_name", "hire_date"]]
# Steps of expectation maximisation, and what is taken as seen before any data: agreeing and other pairs of one person.
ROUNDS, PRIOR_AGREE, PRIOR_DIFFER = 50, 19.0, 1.0
# Log odds from which a pair teaches how one person's records agree.
SURE = 3.0


def profiles(records: DataFrame) -> DataFrame:
    """Distinct contents of the identifying fields, without case and outer spaces: their hash ``key``, and ``person``, their smallest record id."""

    def text(name: str) -> Column:
        value = F.lower(F.trim(F.regexp_replace(name, r"\s+", " ")))
        return F.when(value != "", value).alias(name)

    # An address needs something on both sides of the @ to tell anything; some sources write "at".
    email = F.regexp_replace(F.regexp_replace(F.lower("email"), r"\s+at\s+", "@"), r"\s+", "")
    clean = records.select("record_id", "employee_id", text("first_name"), text("last_name"), F.when(email.rlike("[^@]@[^@.]"), email).alias("email"), "hire_date")
    return clean.withColumn("key", F.xxhash64(*[F.coalesce(F.col(f).cast("string"), F.lit("\0")) for f in FIELDS]))


def connected(edges: DataFrame) -> DataFrame:
    """(node, root) of each node in ``edges`` (a, b): root is the smallest node that edges lead to."""
    both = checkpoint(edges.select("a", "b").union(edges.select("b", "a")).distinct())
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select("node", F.least("node", "low").alias("root"))
    while True:
        near = both.join(labels, both.b == labels.node).groupBy(F.col("a").alias("node")).agg(F.min("root").alias("low"))
        closer = labels.join(near, "node").select("node", F.least("root", "low").alias("root"), F.col("root").alias("before"))
        jump = labels.select(F.col("node").alias("root"), F.col("root").alias("next"))
        moved = checkpoint(closer.join(jump, "root").select("node", F.least("root", "next").alias("root"), "before"))
        labels = moved.select("node", "root")
        if moved.where("root <> before").isEmpty():
            return labels


def candidate_pairs(people: DataFrame) -> DataFrame:
    """(a, b) and per field whether the two agree (null if either lacks it)."""
    found = []
    for block in BLOCKS:
        others = [f for f in ("hire_date", "last_name", "first_name", "email") if f not in block]
        order = Window.partitionBy(*block).orderBy(*others, "person")
        before = F.lag(F.struct("person", *FIELDS)).over(order)
        rows = people.where(" AND ".join(f"{f} IS NOT NULL" for f in block)).withColumn("before", before).where("before IS NOT NULL")
        found.append(rows.select(F.col("before.person").alias("a"), F.col("person").alias("b"), *[(F.col(f) == F.col(f"before.{f}")).alias(f) for f in FIELDS]))
    return reduce(DataFrame.union, found).distinct()


def chance_agreement(people: DataFrame) -> dict[str, float]:
    """How likely two unrelated people are to agree in each field: the sum of its values' squared shares."""
    out = {}
    for f in FIELDS:
        n, squares = people.where(F.col(f).isNotNull()).groupBy(f).count().agg(F.sum("count"), F.sum(F.col("count").cast("double") ** 2)).first()
        out[f] = min(0.5, max(squares / n**2, 1e-12)) if n else 0.5
    return out


def agreement_weights(patterns: list[tuple], chance: dict[str, float], people: int) -> tuple[float, dict[str, tuple[float, float]]]:
    """The log odds that two people are one before looking, and what agreeing and differing in each field add.

    ``patterns`` has a row per pattern of agreement (True, False or None per field) with its number of pairs.
    """
    prior = -math.log(max(people, 2))
    agree = np.array([[{True: 1, False: 0, None: -1}[x] for x in row[:-1]] for row in patterns], int).reshape(-1, len(FIELDS))
    pairs = np.array([row[-1] for row in patterns], float)
    u = np.array([chance[f] for f in FIELDS])
    m = np.full(len(FIELDS), PRIOR_AGREE / (PRIOR_AGREE + PRIOR_DIFFER))
    for _ in range(ROUNDS):
        gains = np.where(agree == 1, np.log(m / u), np.where(agree == 0, np.log((1 - m) / (1 - u)), 0))
        # Only clear cases teach: candidates agree by design, so many doubtful pairs would pass for one person's.
        same = pairs * (prior + gains.sum(1) > SURE)
        m = ((same[:, None] * (agree == 1)).sum(0) + PRIOR_AGREE) / ((same[:, None] * (agree >= 0)).sum(0) + PRIOR_AGREE + PRIOR_DIFFER)
    return prior, {f: (float(np.log(m[i] / u[i])), float(np.log((1 - m[i]) / (1 - u[i])))) for i, f in enumerate(FIELDS)}


def resolve_people(records: DataFrame) -> DataFrame:
    """record_id, employee_id and person_id of each distinct record; person_id is the smallest record id of the person."""
    known = checkpoint(profiles(records.dropDuplicates(["record_id"])))
    people = checkpoint(known.groupBy("key").agg(F.min("record_id").alias("person"), F.count("*").alias("records"), *[F.first(f).alias(f) for f in FIELDS]))
    pairs = checkpoint(candidate_pairs(people))
    patterns = [tuple(r) for r in pairs.groupBy(*FIELDS).count().collect()]  # three outcomes per field
    # Records with the same contents agree in all that they have.
    alike = people.select("records", *[F.when(F.col(f).isNotNull(), True).alias(f) for f in FIELDS])
    patterns += [tuple(r) for r in alike.groupBy(*FIELDS).agg(F.sum(F.col("records") - 1)).collect()]
    prior, weights = agreement_weights(patterns, chance_agreement(people), people.count())
    evidence = sum((F.when(F.col(f), agree).when(~F.col(f), differ).otherwise(0.0) for f, (agree, differ) in weights.items()), F.lit(prior))
    roots = connected(pairs.where(evidence > 0)).select(F.col("node").alias("person"), "root")
    # Equal contents only make one person if they say enough: a common name alone doesn't.
    enough = sum((F.when(F.col(f).isNotNull(), agree).otherwise(0.0) for f, (agree, _) in weights.items()), F.lit(prior)) > 0
    found = people.where(enough).select("key", "person").join(roots, "person", "left").select("key", F.coalesce("root", "person").alias("root"))
    return known.join(found, "key", "left").select("record_id", "employee_id", F.coalesce("root", "record_id").alias("person_id"))
