"""Corpus jobs: functions of (spark, data_dir) that apply one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsentry.llm import (byte_bpe, fingerprints, language_model, licenses, main_text, near_dups, passages, personal_data,
                            quality_model, quality_rules, source_mix)
from cardsentry.sources.tables import read_table


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles."""
    return near_dups.near_duplicates(read_table(spark, data_dir, "documents"))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail addresses, IP addresses, card and phone numbers in every document."""
    return personal_data.find_personal_data(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A learned quality score for every document."""
    return quality_model.quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that documents share with earlier ones."""
    return passages.shared_passages(read_table(spark, data_dir, "documents"))


def score_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model log-probability of every document."""
    return language_model.score_texts(read_table(spark, data_dir, "documents"))


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract_main_text(read_table(spark, data_dir, "pages"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's token ids and their decoding."""
    return byte_bpe.token_digests(read_table(spark, data_dir, "documents"))


def mix_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling probability of every document for a more even mix of sources, languages and topics."""
    return source_mix.mix_probabilities(read_table(spark, data_dir, "documents"))


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the quality rules on every document."""
    return quality_rules.apply_quality_rules(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def fingerprint_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy."""
    return fingerprints.fingerprint_edits(read_table(spark, data_dir, "documents"))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that every document names or quotes."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))
