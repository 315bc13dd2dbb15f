"""Quality scores by attention-based multiple-instance learning.

A text is a bag of passages of a hundred words.  Every passage is encoded, a gated
attention network learned from the texts' labels weighs the passages, and the
weighted sum is scored.  So one label per text is enough to learn which passages
matter.  A passage is described by the shares of its characters, its word length
and how many of its words repeat.

The model is fitted with numpy on a bounded sample of labelled texts; scoring runs
over all texts where they lie.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.frames import on_whole_rows, with_text_columns
from cardsentry.llm.textarrays import Block, mix, word_starts, words

PASSAGE_WORDS = 100
#: Labelled texts of each class that the model is fitted on at most.
TRAINING_TEXTS = 1500
HIDDEN, ATTENTION, EPOCHS, BATCH_TEXTS, RATE = 24, 12, 40, 100, 0.01

_CHARACTER = np.zeros(256, np.int64)
_CHARACTER[33:127] = np.arange(1, 95)
_CHARACTER[128:] = 95
FEATURES = 96 + 2


def passage_features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """One row of features per passage, and the bounds of each text within them.

    A text without words is one empty passage.
    """
    starts = word_starts(block)
    hashes, bounds = words(block)
    n_words = np.diff(bounds)
    n_passages = np.maximum(-(-n_words // PASSAGE_WORDS), 1)
    ends = np.concatenate([[0], np.cumsum(n_passages)])
    text = np.repeat(np.arange(block.n_texts), n_words)
    passage = ends[text] + (np.arange(len(hashes)) - bounds[text]) // PASSAGE_WORDS
    total = int(ends[-1])

    stops = np.append(starts[1:], len(block.data))
    stops = np.minimum(stops, block.bounds[text + 1]) if len(text) else stops[:0]
    first = int(starts[0]) if len(starts) else len(block.data)
    of_byte = np.repeat(passage, np.diff(np.append(starts, len(block.data)))) if len(starts) else np.zeros(0, np.int64)
    histogram = np.bincount(of_byte * 96 + _CHARACTER[block.data[first:]], minlength=total * 96)[:total * 96].reshape(total, 96)
    count = np.maximum(np.bincount(passage, minlength=total), 1)

    keys = np.sort(mix(hashes + passage.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(24) | passage.astype(np.uint64) << np.uint64(40))
    repeats = np.bincount((keys[1:][keys[1:] == keys[:-1]] >> np.uint64(40)).astype(np.int64), minlength=total)
    length = np.bincount(passage, stops - starts, minlength=total) / count
    shares = np.sqrt(histogram / np.maximum(histogram.sum(axis=1, keepdims=True), 1))
    return np.column_stack([shares, np.log1p(length), repeats / count]).astype(np.float32), ends


class AttentionModel:
    """Gated attention over passages, a weighted sum, and one logistic output."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        shapes = {"encode": (FEATURES, HIDDEN), "encode_bias": (HIDDEN,), "tanh": (HIDDEN, ATTENTION), "gate": (HIDDEN, ATTENTION),
                  "weigh": (ATTENTION,), "score": (HIDDEN,), "score_bias": (1,)}
        self.weights = {name: rng.normal(0, 1 / np.sqrt(shape[0]), shape) * (not name.endswith("bias")) for name, shape in shapes.items()}

    def forward(self, x: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
        w, starts, sizes = self.weights, bounds[:-1], np.diff(bounds)
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        t, g = np.tanh(h @ w["tanh"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        a = (t * g) @ w["weigh"]
        a = np.exp(a - np.repeat(np.maximum.reduceat(a, starts), sizes))
        a /= np.repeat(np.add.reduceat(a, starts), sizes)
        z = np.add.reduceat(a[:, None] * h, starts)
        return {"h": h, "t": t, "g": g, "a": a, "z": z, "p": 1 / (1 + np.exp(-(z @ w["score"] + w["score_bias"])))}

    def gradients(self, x: np.ndarray, bounds: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss."""
        w, f, starts, sizes = self.weights, self.forward(x, bounds), bounds[:-1], np.diff(bounds)
        d_out = (f["p"] - y) / len(y)
        d_z = np.repeat(d_out, sizes)[:, None] * w["score"]
        d_a = (d_z * f["h"]).sum(axis=1)
        d_e = f["a"] * (d_a - np.repeat(np.add.reduceat(f["a"] * d_a, starts), sizes))
        d_t = d_e[:, None] * w["weigh"] * f["g"] * (1 - f["t"] ** 2)
        d_g = d_e[:, None] * w["weigh"] * f["t"] * f["g"] * (1 - f["g"])
        d_h = (f["a"][:, None] * d_z + d_t @ w["tanh"].T + d_g @ w["gate"].T) * (1 - f["h"] ** 2)
        return {"encode": x.T @ d_h, "encode_bias": d_h.sum(axis=0), "tanh": f["h"].T @ d_t, "gate": f["h"].T @ d_g,
                "weigh": (f["t"] * f["g"]).T @ d_e, "score": f["z"].T @ d_out, "score_bias": d_out.sum(keepdims=True)}

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, seed: int = 0) -> AttentionModel:
        rng, optimizer = np.random.default_rng(seed), Adam(self.weights, RATE)
        for _ in range(EPOCHS):
            for part in np.array_split(rng.permutation(len(bags)), max(1, len(bags) // BATCH_TEXTS)):
                sizes = [len(bags[i]) for i in part]
                optimizer.step(self.gradients(np.concatenate([bags[i] for i in part]), np.cumsum([0, *sizes]), labels[part]))
        return self


class Adam:
    """Adam steps on a dictionary of arrays, changed in place."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.turn = weights, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.turn += 1
        for k, g in gradients.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g * g - self.square[k])
            self.weights[k] -= self.rate * (self.mean[k] / (1 - 0.9 ** self.turn)) / (np.sqrt(self.square[k] / (1 - 0.999 ** self.turn)) + 1e-8)


def held_out(doc_id: Column) -> Column:
    """A third of the ids, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def fit_quality_model(documents: DataFrame, labels: DataFrame) -> AttentionModel:
    """Fit on up to ``TRAINING_TEXTS`` texts of each class, those whose ids hash lowest.

    Without labels the model stays at one half for every text.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "quality").dropDuplicates(["doc_id"])
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = usable.where("quality = 0").orderBy(*order).limit(TRAINING_TEXTS).union(usable.where("quality = 1").orderBy(*order).limit(TRAINING_TEXTS))

    def compute(block: Block) -> list:
        rows, bounds = passage_features(block)
        return [pa.ListArray.from_arrays((bounds * FEATURES).astype(np.int32), rows.ravel())]

    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    sample = sorted(with_text_columns(texts, "text", "features array<float>", compute).collect(), key=lambda row: (row["doc_id"], row["features"]))
    model = AttentionModel()
    if sample:
        model.fit([np.array(row["features"], np.float32).reshape(-1, FEATURES) for row in sample], np.array([row["quality"] for row in sample], float))
    else:
        model.weights["score"][:] = 0
    return model


def score_quality(documents: DataFrame, model: AttentionModel, score_col: str = "score") -> DataFrame:
    """Replace the text column by the score of the whole text, 0 to 1; null texts count as empty."""
    return with_text_columns(documents, "text", f"{score_col} double", lambda block: [model.forward(*passage_features(block))["p"].astype(float)])


def without_low_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep the documents whose text scores at least one half, with all their columns."""
    model = fit_quality_model(documents, labels)
    probability = lambda block: [model.forward(*passage_features(block))["p"].astype(float)]
    return on_whole_rows(documents, ["text"], lambda rows: with_text_columns(rows, "text", "score double", probability, keep_text=True).where("score >= 0.5"))


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit on labelled texts that are not held out, and score all texts.

    Returns one row per input row: ``doc_id``, ``held_out``, ``score`` and
    ``predicted``.  Only the text enters a score.  A null id is not held out.
    """
    scored = score_quality(documents.select("doc_id", "text"), fit_quality_model(documents, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
