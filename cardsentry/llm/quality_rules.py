"""Quality rules whose cutoffs limit, with proof, how many good texts they reject.

Each rule compares one percentage of a text with a cutoff.  Labelled texts give,
per stratum (language), how many good and bad texts each cutoff would reject.  A
cutoff is certified when an exact binomial test shows that it rejects at most the
allowed share of good texts.  Cutoffs are tested from the loosest on and testing
stops at the first failure, so the tests of one rule need no correction.  The allowed
share is divided by the number of rules, and the error by the number of rules and strata
(Bonferroni), so all cutoffs of all strata hold together.  Of the certified cutoffs each rule takes the one that rejects most bad texts net of good
ones.  A stratum with too few labelled texts for a proof gets no cutoffs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.frames import cut_lineage, with_text_columns
from cardsentry.llm.textarrays import Block, lines, mix, white_space, windows, word_starts, words

MAX_FALSE_REJECTION = 0.05
MAX_ERROR = 0.05
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
WINDOW_WORDS = 3

#: Rule name and the two counts whose percentage it limits.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "repeats": ("n_repeat_words", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "line_copies": ("n_dup_lines", "n_lines"),
}

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CAPITALS = np.isin(np.arange(256), np.arange(65, 91))
_COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_capitals long, n_lines long"


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _copies(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions that equal an earlier one of the same text, and all that have an equal."""
    keys = hashes ^ mix(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later = order[1:][same]
    return later, np.union1d(later, order[:-1][same])


def text_counts(block: Block) -> list[np.ndarray]:
    """The counts that the rules use, for each text of a block."""
    inside = ~white_space(block.data)
    starts = word_starts(block)
    hashes, bounds = words(block, fold_case=False)

    line_hashes, line_at = lines(block)
    filled = np.diff(np.searchsorted(starts, np.append(line_at, len(block.data)))) > 0
    line_text = np.searchsorted(block.bounds, line_at[filled], "right") - 1
    later, _ = _copies(line_hashes[filled], line_text)

    runs, run_bounds = windows(hashes, bounds, WINDOW_WORDS)
    run_text = np.repeat(np.arange(block.n_texts), np.diff(run_bounds))
    _, repeated = _copies(runs, run_text)
    first = repeated + (bounds[:-1] - run_bounds[:-1])[run_text[repeated]]
    covered = np.zeros(len(hashes), bool)
    for k in range(WINDOW_WORDS):
        covered[first + k] = True

    characters = inside & ((block.data & 0xC0) != 0x80)
    return [np.diff(bounds), _per_text(characters, block.bounds), _per_text(_SYMBOLS[block.data], block.bounds),
            np.bincount(line_text[later], minlength=block.n_texts), _per_text(covered, bounds),
            _per_text(_CAPITALS[block.data], block.bounds), np.bincount(line_text, minlength=block.n_texts)]


def _level(rule: str):
    part, whole = RULES[rule]
    return F.when(F.col(whole) > 0, F.floor(100 * F.col(part) / F.col(whole))).otherwise(0)


def is_certified(rejected: int, good: int, share: float, error: float) -> bool:
    """Whether at most ``share`` of good texts are rejected, with an error of at most ``error``.

    Exact one-sided binomial test: so few rejections must be that unlikely at ``share``.
    """
    if rejected >= good * share:
        return False
    steps = np.arange(rejected)
    terms = np.log((good - steps) / (steps + 1.0)) + np.log(share / (1 - share))
    logs = good * np.log1p(-share) + np.concatenate([[0.0], np.cumsum(terms)])
    return bool(np.exp(logs - logs.max()).sum() * np.exp(logs.max()) <= error)


def _cutoffs(levels: pd.DataFrame, error: float) -> pd.DataFrame:
    """Certified cutoffs of one stratum from its labelled texts by rule and percentage; ``error`` is that of each rule."""
    out = {"stratum": levels["stratum"].iloc[0]}
    for rule in RULES:
        own = levels[levels["rule"] == rule].sort_values("level", ascending=False)
        good, lost, caught, best = int(own["good"].sum()), 0, 0, 0
        out[rule] = None
        for level, n_good, n_bad in zip(own["level"], own["good"], own["bad"], strict=True):
            lost, caught = lost + int(n_good), caught + int(n_bad)
            if not is_certified(lost, good, MAX_FALSE_REJECTION / len(RULES), error):
                break
            if caught - lost > best:
                best, out[rule] = caught - lost, level
    return pd.DataFrame([out]).astype({rule: "Int64" for rule in RULES})


def rule_cutoffs(counts: DataFrame, labels: DataFrame) -> DataFrame:
    """Per stratum, the percentage from which each rule rejects; null where nothing is certified."""
    quality = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), _level(r).alias("level")) for r in RULES]))
    levels = (counts.join(quality, "doc_id").select("stratum", "quality", rules.alias("r"))
              .groupBy("stratum", "r.rule", "r.level")
              .agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad")))
    strata = levels.select("stratum").distinct().count()
    return levels.groupBy("stratum").applyInPandas(lambda own: _cutoffs(own, MAX_ERROR / (len(RULES) * max(1, strata))), "stratum string, " + ", ".join(f"{r} long" for r in RULES))


def apply_quality_rules(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        stratum_col: str = "lang") -> DataFrame:
    """Judge every text by the fixed rules and the certified cutoffs.

    Returns one row per input row: id, the counts, ``base_failed`` (fewer than 50
    words, or more than half of them in repeated windows of three) and ``kept``.
    Null and empty texts have no words and fail.  Null strata form one stratum.
    Other columns are ignored.
    """
    texts = documents.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(stratum_col).cast("string"), F.lit("")).alias("stratum"),
                             F.col(text_col).alias("text"))
    counts = cut_lineage(with_text_columns(texts, "text", _COUNTS, text_counts))
    judged = counts.join(rule_cutoffs(counts, labels), "stratum", "left")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    rejected = F.lit(False)
    for rule in RULES:
        rejected = rejected | F.coalesce(_level(rule) >= F.col(rule), F.lit(False))
    return (judged.withColumn("base_failed", failed).withColumn("kept", ~failed & ~rejected)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"))
