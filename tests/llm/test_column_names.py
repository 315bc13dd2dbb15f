"""Operators that return whole documents, on tables that already have columns named like their own.  All texts are made up for the tests."""

import pytest

from cardsentry.llm import byte_bpe, near_dups, quality_model, source_mix

NAMES = ["score", "quality_score", "others", "own_shingles", "own_node", "node", "root", "component_id", "mix_probability", "mix_source", "mix_tokens",
         "probability", "n_shingles", "family", "a column", "none"]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, f"some words that differ {i} " * 9, None if i % 3 else "en", "s", *[f"{name} {i}" for name in NAMES]) for i in range(30)]
    return spark.createDataFrame([*rows, rows[4], (31, None, None, None, *[None] * len(NAMES))], ["doc_id", "text", "lang", "source", *NAMES])


def test_columns_of_all_names_pass_unchanged(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    rows = {str(row) for row in documents.collect()}
    for kept in (quality_model.without_low_quality(documents, labels), near_dups.without_near_duplicates(documents), source_mix.sample_mix(documents)):
        assert kept.columns == documents.columns
        found = [str(row) for row in kept.collect()]
        assert found and set(found) <= rows


def test_earlier_ids_are_replaced(documents):
    encoded = byte_bpe.encode_texts(documents.withColumnRenamed("node", "ids"))
    assert encoded.columns.count("ids") == 1 and byte_bpe.decode_ids(encoded).where("doc_id = 3").first().text.startswith("some words")
