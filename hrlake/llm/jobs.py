"""Corpus jobs over a folder of tables: each reads its table, applies one operator and returns all of its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from hrlake.llm import (byte_bpe, decontaminate, language_id, lexical_search, ngram_join, personal_data, quality_rules, repeated_text, source_mix,
                        token_alignment, token_grammar, url_filter)
from hrlake.llm.common import read_table, scratch_folder


def predict_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    return language_id.cross_checked_languages(read_table(spark, source_dir, "documents"))


def judge_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality measures of every document, and whether it is kept."""
    return quality_rules.judge_documents(read_table(spark, source_dir, "documents"))


def group_similar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classes of documents that share 85 % of their four-word shingles."""
    return ngram_join.similar_documents(read_table(spark, source_dir, "documents"), n=4, percent=85)


def find_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every document holds personal data."""
    return personal_data.personal_data_report(read_table(spark, source_dir, "documents"))


def find_benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return decontaminate.benchmark_overlaps(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))


def tokenize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document and the text decoded from them, as digests."""
    return byte_bpe.token_digests(read_table(spark, source_dir, "documents"))


def filter_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rule that covers each page's URL, and the verdict."""
    return url_filter.judge_urls(read_table(spark, source_dir, "pages"))


def write_token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents' token ids to compressed shards in the shared scratch folder, and read them back."""
    path = scratch_folder(spark, "token-shards")
    token_grammar.write_shards(read_table(spark, source_dir, "documents"), path)
    return token_grammar.read_shards(spark, path)


def remove_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes or more that occur earlier."""
    return repeated_text.remove_repeated_text(read_table(spark, source_dir, "documents"))


def align_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    return token_alignment.align_tokenizers(read_table(spark, source_dir, "documents"))


def mix_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of half as many words again takes of every document, with sources weighing 3, 1 and 2 in turn."""
    docs = read_table(spark, source_dir, "documents")
    mix = source_mix.mix_sources(docs, source_mix.cycled_weights(docs, (3, 1, 2)), percent=150, most=2)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def search_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return lexical_search.best_documents(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
