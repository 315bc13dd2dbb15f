"""Fingerprints against plain sums, and likeness on texts without punctuation."""

import random

from pyspark.sql import functions as F

from cardsentry.llm import fingerprints

SCHEMA = "doc_id long, text string"


def plain_words(seed: int, size: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(size))


def test_likeness_without_punctuation(spark):
    frame = spark.createDataFrame([(i, plain_words(i, 200)) for i in range(60)], SCHEMA)
    rows = fingerprints.fingerprint_edits(frame).collect()
    edited = sum(r.near_edited for r in rows) / len(rows)
    following = sum(r.near_next for r in rows) / len(rows)
    assert 0.4 < edited < 0.6 and following < 0.15
    assert sum(r.near_edited > r.near_next for r in rows) >= 57


def test_components_are_counts_of_bits(spark):
    texts = ["", "one", "one two", plain_words(1, 900), " \n\t\n a  b c\n\nd e f g ", plain_words(2, 129), plain_words(3, 254) + "\n" + plain_words(4, 2)]
    frame = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    for row in frame.select("text", fingerprints.run_hashes(F.col("text")).alias("runs"), fingerprints.fingerprint_vector(F.col("text")).alias("v")).collect():
        words = [p.split() for p in row.text.split("\n") if p.strip()]
        assert len(row.runs) == row.v[fingerprints.EXACT] == sum(max(1, len(w) - 2) for w in words)
        assert row.v[fingerprints.EXACT + 1:] == [sum(h >> bit & 1 for h in row.runs) for bit in range(64)]


def test_long_sums_wrap_without_reaching_their_neighbours(spark):
    top = (1 << 32) - 1
    row = spark.createDataFrame([([top, 5], [2, 1])], "a array<long>, b array<long>").select(
        fingerprints.combine(F.col("a"), F.col("b")).alias("sum")).first()
    assert row["sum"] == [1, 6]
