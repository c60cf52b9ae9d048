"""URL rules looked up in cascades of Bloom filters.

A rule is a host and the beginning of a path. Only a few rule strings could
cover a URL: one for each number of host labels and each path length that rules
have. All such strings of the corpus are the key universe. For each list (allow,
block), level one of its cascade encodes the listed keys; of the other keys in
the universe it passes a few by mistake, and these are encoded by level two,
whose mistakes among the listed keys make level three, and so on until a level
makes none. For every key of the universe the answer is then exact, and URLs are
judged where they lie, without a join.

Only DataFrame functions are used. A level's bits are one array, which each
executor gets once: about two bytes for each listed key, and fewer on later levels.

Defined results: the host lies between the first ``://`` and the next ``/``,
``?``, ``#`` or the end; a null URL or one without ``://`` has an empty host and
path and no rule. The longest rule wins, and among equally long ones that with
the longer host. Where no list covers a URL, it is allowed. A key on both lists
blocks. A rule without a slash covers its hosts whole; null rules count for nothing.
Repeated and empty inputs give repeated and empty results; other columns of
``pages`` play no part.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from hrlake.operators.lineage import checkpoint

#: The built-in rules: how a URL's host and path begin, subdomains included.
ALLOWED = ("org/", "com/fr/")
BLOCKED = ("example.org/es/", "example.org/en/1", "com/de/")


def url_parts(url: Column) -> tuple[Column, Column]:
    """The host, A to Z in lower case, and the path of a URL."""
    rest = F.when(F.instr(url, "://") > 0, url.substr(F.instr(url, "://") + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, "(?s)^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, "(?s)^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def rule_keys(spark: SparkSession, rules: DataFrame | Iterable[str]) -> DataFrame:
    """The listed keys as a table with one column ``key``, from such a list or the first column of a table."""
    if not isinstance(rules, DataFrame):
        rules = spark.createDataFrame([(rule,) for rule in rules], "key string")
    return rules.select(F.col(f"`{rules.columns[0]}`").cast("string").alias("key")).dropna()


def rule_shapes(keys: DataFrame) -> list[tuple[int, int]]:
    """How many host labels and path characters the listed keys have, longer hosts first."""
    host = F.substring_index("key", "/", 1)
    labels = F.length(host) - F.length(F.replace(host, F.lit("."))) + 1
    shapes = keys.select(labels.alias("labels"), (F.length("key") - F.length(host)).alias("n")).distinct()
    return sorted(map(tuple, shapes.collect()), reverse=True)


def candidate_keys(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """The strings that could be a rule for this URL, given the shapes that rules have."""
    keys = [F.when(F.length(path) >= n, F.concat(F.substring_index(host, ".", -labels), F.substring(path, 1, n)))
            for labels, n in shapes]
    return F.array_compact(F.array(*keys)) if keys else F.array().cast("array<string>")


@dataclass(frozen=True)
class Level:
    """One Bloom filter of a cascade: ``size`` words of 64 bits, stored as one row with the array ``words``."""

    number: int
    hashes: int
    size: int
    stored: DataFrame | None = None

    def places(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(self.number), F.lit(i)), F.lit(64 * self.size)) for i in range(self.hashes)]

    def may_hold(self, key: Column, words: Column) -> Column:
        bits = [F.getbit(F.get(words, F.floor(p / 64).cast("int")), (p % 64).cast("int")) == 1 for p in self.places(key)]
        return reduce(lambda a, b: a & b, bits)


def build_level(number: int, keys: DataFrame, n: int, others: int) -> Level:
    """A filter of ``n`` keys, sized so that about as many of the ``others`` pass by mistake as there are keys, or fewer."""
    hashes = max(3, math.ceil(math.log2(max(1.0, others / n))) + 1)
    level = Level(number, hashes, math.ceil(n * hashes / math.log(2) / 64) + 1)
    places = keys.select(F.explode(F.array(*level.places(F.col("key")))).alias("place"))
    held = places.select(F.floor(F.col("place") / 64).alias("word"), F.expr("shiftleft(1L, CAST(place % 64 AS INT))").alias("bits"))
    empty = keys.sparkSession.range(level.size).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
    words = held.unionAll(empty).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    ordered = F.array_sort(F.collect_list(F.struct("word", "bits")))
    return replace(level, stored=checkpoint(words.agg(F.transform(ordered, lambda w: w["bits"]).alias("words"))))


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[Level]:
    """Levels that answer exactly for every key of ``listed`` and ``universe`` (columns ``key``)."""
    inside = listed = listed.select("key").distinct()
    outside, others = universe.select("key"), universe.count()
    levels: list[Level] = []
    while n := inside.count():
        levels.append(build_level(len(levels), inside, n, others))
        passed = outside.where(levels[-1].may_hold(F.col("key"), levels[-1].stored.scalar())).distinct()
        if len(levels) == 1:
            passed = passed.join(listed, "key", "left_anti")
        inside, outside, others = checkpoint(passed), inside, n
    return levels


def filter_bits(**cascades: list[Level]) -> Column:
    """The bits of all levels: a struct with one array of levels for each cascade."""
    return F.struct(*(F.array(*(level.stored.scalar() for level in levels)).cast("array<array<bigint>>").alias(name)
                      for name, levels in cascades.items()))


def is_listed(levels: list[Level], bits: Column, key: Column) -> Column:
    """What the first level that refuses the key says, or the last one if all let it pass; ``bits`` are the levels' arrays."""
    answer = F.lit(len(levels) % 2 == 1)
    for level in reversed(levels):
        answer = F.when(~level.may_hold(key, bits[level.number]), F.lit(level.number % 2 == 1)).otherwise(answer)
    return answer


def judge_urls(pages: DataFrame, allowed: DataFrame | Iterable[str] = ALLOWED, blocked: DataFrame | Iterable[str] = BLOCKED) -> DataFrame:
    """page_id, host, path, the rule that covers the URL (or null) and the verdict of each page."""
    allowed, blocked = (rule_keys(pages.sparkSession, rules) for rules in (allowed, blocked))
    host, path = url_parts(F.col("url").cast("string"))
    parts = pages.select(F.col("page_id").cast("long"), host.alias("host"), path.alias("path"))
    parts = parts.withColumn("keys", candidate_keys(F.col("host"), F.col("path"), rule_shapes(allowed.unionAll(blocked))))
    universe = parts.select(F.explode("keys").alias("key"))
    allow, block = build_cascade(allowed, universe), build_cascade(blocked, universe)

    def covering_rule(row: Column) -> Column:
        bits = row["bits"]
        fitting = F.filter(row["keys"], lambda key: is_listed(allow, bits["allow"], key) | is_listed(block, bits["block"], key))
        longest = F.array_max(F.transform(fitting, lambda key, i: F.struct(F.length(key).alias("n"), (-i).alias("i"), key.alias("rule"))))
        return F.struct(longest["rule"].alias("rule"), is_listed(block, bits["block"], longest["rule"]).alias("blocks"))

    # Functions with lambdas can't be written over subqueries, so the bits are a column first. It is named once below,
    # which lets the optimizer put it in place there; no row ever carries the bits.
    parts = parts.withColumn("bits", filter_bits(allow=allow, block=block))
    judged = parts.select("page_id", "host", "path", F.transform(F.array(F.struct("keys", "bits")), covering_rule)[0].alias("found"))
    verdict = F.when(F.col("found.rule").isNotNull() & F.col("found.blocks"), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "found.rule", verdict.alias("verdict"))
