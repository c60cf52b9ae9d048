r"""Quality rules on documents, tightened for hosts that break them often.

Each document is measured once: words, symbols, repeated lines and repeated
eight-word windows. Too short and too repetitive documents fail outright. These
failures and those of the softer rules (many symbols, exclamation marks or
repeated lines) are counted by host, and each host's failure rate is shrunk towards what is usual among hosts by a beta
prior fitted to all hosts, so that a host of three documents isn't judged on
them alone. Documents of a host whose shrunken rate is high have to keep the
softer limits too; elsewhere only the wide limits hold. A clean document passes
on any host.

Only DataFrame functions are used. The measures are stored once in the
checkpoint folder, as both the host totals and the verdicts read them.

Defined results: words are runs of characters other than the space and the ASCII
controls 9 to 13; a null or empty text has no words and fails; documents without
a host count as one host; an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from hrlake.operators.lineage import checkpoint

WINDOW = 8
MIN_WORDS, MAX_REPEAT_PERCENT = 20, 30
#: The softer rules per 100 words: symbols, exclamation marks, repeated lines. A host's rate counts what is above the strict limits, besides outright failures.
STRICT_LIMITS, WIDE_LIMITS = (10, 10, 2), (30, 40, 10)
#: A host is strict when its shrunken failure rate is above this share.
STRICT_RATE = 0.2
_BLANK = r"\x20\x09-\x0D"


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once per row."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside windows of WINDOW words that occur twice or more in the array."""

    def covered(hashes: Column) -> Column:
        # Equal windows are neighbours after sorting; a place counts if either neighbour has its hash.
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = _let(placed, lambda s: F.filter(s, lambda x, k: (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"])))
        places = F.array_sort(F.transform(repeated, lambda x: x["i"]))
        new = _let(places, lambda p: F.transform(p, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - x, F.lit(WINDOW)))))
        return F.aggregate(new, F.lit(0), lambda total, x: total + x)

    def count(w: Column) -> Column:
        hashes = F.transform(w, lambda x: F.xxhash64(x))
        windows = _let(hashes, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, *(F.get(h, i + k) for k in range(1, WINDOW)))))
        whole = F.slice(windows, 1, F.size(w) - (WINDOW - 1))
        return _let(whole, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))

    return _let(words, lambda w: F.when(F.size(w) <= WINDOW, 0).otherwise(count(w)))


def document_measures(docs: DataFrame) -> DataFrame:
    """doc_id, source and the measures of each whole text."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.filter(F.split(text, f"[{_BLANK}]+"), lambda w: w != "")
    measured = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string").alias("host"), text.alias("text"), words.alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{_BLANK}]"))
    return measured.select(
        "doc_id", "host", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace("text", "[^!]+", "")).cast("long").alias("n_shouts"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).cast("long").alias("n_repeat_words"))


def _breaks(limits: tuple[int, int, int]) -> Column:
    symbols, shouts, lines = (F.col(c) * 100 > F.col("n_words") * limit for c, limit in zip(("n_symbols", "n_shouts", "n_dup_lines"), limits))
    return symbols | shouts | lines


def _fails_outright() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT)


def host_rates(measures: DataFrame) -> DataFrame:
    """Per host: documents, those that fail any rule, and the failure rate shrunk by the prior of all hosts.

    The beta prior has the mean of the hosts' rates, and weighs the more, the less
    hosts differ. How much they do is their rates' variance beyond what chance makes
    of equal rates (method of moments). Each host counts once there, so one large bad
    host doesn't make others seem doubtful; where no difference is left, the prior
    weighs as much as all documents together.
    """
    hosts = measures.groupBy("host").agg(F.count("*").alias("n"), F.sum((_fails_outright() | _breaks(STRICT_LIMITS)).cast("long")).alias("failed"))
    rate = F.col("failed") / F.col("n")
    prior = hosts.agg(F.avg(rate).alias("mean"), F.avg(rate * rate).alias("squares"), F.avg(1 / F.col("n")).alias("smallness"), F.sum("n").alias("docs"))
    chance = F.col("mean") * (1 - F.col("mean"))
    spread = F.col("squares") - F.col("mean") * F.col("mean")
    # The correlation of two documents of one host.
    alike = F.when((chance > 0) & (F.col("smallness") < 1), (spread / chance - F.col("smallness")) / (1 - F.col("smallness")))
    weight = F.when(alike > 1 / F.col("docs"), F.greatest(F.lit(1.0), 1 / alike - 1)).otherwise(F.col("docs"))
    prior = prior.select("mean", weight.alias("weight"))
    return hosts.crossJoin(F.broadcast(prior)).select(
        "host", "n", "failed", ((F.col("failed") + F.col("mean") * F.col("weight")) / (F.col("n") + F.col("weight"))).alias("rate"))


def judge_documents(docs: DataFrame) -> DataFrame:
    """The measures of each document, ``base_failed``, and the verdict ``kept``."""
    measures = checkpoint(document_measures(docs))
    strict = host_rates(measures).where(F.col("rate") > STRICT_RATE).select(F.col("host").alias("strict_host"))
    return (measures.join(strict, F.col("host").eqNullSafe(F.col("strict_host")), "left")
            .withColumn("base_failed", _fails_outright())
            .withColumn("strict", F.col("strict_host").isNotNull())
            .withColumn("kept", ~F.col("base_failed") & ~_breaks(WIDE_LIMITS) & ~(F.col("strict") & _breaks(STRICT_LIMITS)))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host", "strict"))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns."""
    rejected = judge_documents(docs).where("NOT kept").select(F.col("doc_id").alias("_rejected"))
    return docs.join(rejected, F.col("doc_id") == F.col("_rejected"), "left_anti")
