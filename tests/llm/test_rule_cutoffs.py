"""Certified cutoffs on made-up counts with enough labelled texts for a proof."""

import math

from cardsentry.llm import quality_rules

COUNTS = "doc_id long, stratum string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_capitals long, n_lines long"


def holds(rejected: int, good: int, error: float) -> bool:
    share = quality_rules.MAX_FALSE_REJECTION / len(quality_rules.RULES)
    return sum(math.comb(good, k) * share ** k * (1 - share) ** (good - k) for k in range(rejected + 1)) <= error


def cutoffs(spark, sizes: dict[str, int]):
    """Good texts have 2 percent symbols, the first of each stratum 30; bad ones have 40."""
    rows, labels = [], []
    for stratum, good in sizes.items():
        for i in range(good + 50):
            symbols = 40 if i >= good else 30 if i == 0 else 2
            rows.append((len(rows), stratum, 100, 100, symbols, 0, 0, 0, 10))
            labels.append((len(labels), int(i < good)))
    found = quality_rules.rule_cutoffs(spark.createDataFrame(rows, COUNTS), spark.createDataFrame(labels, "doc_id long, quality int"))
    return {row.stratum: row for row in found.collect()}


def test_cutoffs_are_certified_where_labels_suffice(spark):
    found = cutoffs(spark, {"en": 900, "fr": 100})
    assert found["en"].symbols == 40 and found["fr"].symbols is None
    assert found["en"].repeats is None and found["en"].capitals is None


def test_more_strata_need_more_proof(spark):
    rules = len(quality_rules.RULES)
    # So many good texts prove a cutoff for one stratum, but not for each of four.
    good = next(n for n in range(100, 2000) if holds(0, n, quality_rules.MAX_ERROR / rules))
    assert not holds(0, good, quality_rules.MAX_ERROR / (4 * rules))
    assert cutoffs(spark, {"en": good})["en"].symbols == 40
    assert all(row.symbols is None for row in cutoffs(spark, dict.fromkeys(["de", "en", "es", "fr"], good)).values())
