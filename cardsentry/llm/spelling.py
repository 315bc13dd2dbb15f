"""Words that differ from a more frequent word by one letter.

Every word that can be made from a vocabulary word by deleting or replacing one letter
is probed against Bloom filters of the vocabulary, one for each word length.  The
filters are small enough to broadcast, and only what passes them is shuffled to an
exact join with the vocabulary, which removes the false positives.  An insertion is the
deletion seen from the longer word, and a replacement is made only towards the larger
letter, so each pair comes up from one side.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.frames import cut_lineage
from cardsentry.llm.textarrays import mix

MIN_LETTERS, MIN_COUNT = 6, 5
#: A more frequent neighbour counts as the right form from this ratio on.
FORM_RATIO = 5
#: Words whose filters are broadcast together: at four to a 64-bit block, 32 MB.  More words take more passes.
PASS_WORDS = 1 << 24
BLOCK_WORDS = 4
#: Longer words share one filter.
MAX_SHARD = 40
#: Letters of the vocabulary whose edits are made at once.
PROBE_LETTERS = 1 << 15

_STEP = 0x9E3779B97F4A7C15
_STEP_BACK = np.uint64(pow(_STEP, -1, 2**64))

Shards = dict[int, tuple[int, int]]


def _letter_codes(points: np.ndarray) -> np.ndarray:
    return mix(points.astype(np.uint64) + np.uint64(1))


class Letters:
    """Words as one array of code points, with hashes that follow an edit without building the word."""

    def __init__(self, words: list[str]):
        self.points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        self.sizes = np.array([len(word) for word in words], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.word = np.repeat(np.arange(len(words)), self.sizes)
        self.place = np.arange(len(self.points)) - self.starts[self.word]
        steps = np.full(int(self.sizes.max(initial=0)) + 1, _STEP, np.uint64)
        steps[0] = 1
        self.power = np.cumprod(steps, dtype=np.uint64)[self.place]
        self.codes = _letter_codes(self.points)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.codes * self.power, dtype=np.uint64)])
        self.hashes = self.sums[self.starts + self.sizes] - self.sums[self.starts]

    def deleted(self, at: np.ndarray) -> np.ndarray:
        """Hashes of the words without the letters ``at``."""
        start = self.starts[self.word[at]]
        before, after = self.sums[at] - self.sums[start], self.sums[start + self.sizes[self.word[at]]] - self.sums[at + 1]
        return before + after * _STEP_BACK

    def replaced(self, at: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """Hashes of the words with ``letters`` in the places ``at``."""
        return self.hashes[self.word[at]] + (_letter_codes(letters) - self.codes[at]) * self.power[at]


def _blocks(hashes: np.ndarray, sizes: np.ndarray, shards: Shards, n_passes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pass, block and bits of each hash; a length without words has the block -1."""
    first, count = (np.array([shards.get(size, (-1, 0))[i] for size in range(MAX_SHARD + 1)]) for i in (0, 1))
    mixed, shard = mix(hashes), np.minimum(sizes, MAX_SHARD)
    block = np.where(count[shard] > 0, first[shard] + ((mixed >> np.uint64(32)) % np.maximum(count[shard], 1).astype(np.uint64)).astype(np.int64), -1)
    bits = np.zeros(len(hashes), np.uint64)
    for shift in (0, 6, 12, 18):
        bits |= np.uint64(1) << (mixed >> np.uint64(shift) & np.uint64(63))
    return (mix(mixed) % np.uint64(n_passes)).astype(np.int64), block, bits


def vocabulary(documents: DataFrame) -> DataFrame:
    """Words of at least six letters that occur at least five times: ``word`` and ``n``."""
    text = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = documents.select(F.explode(F.regexp_extract_all(text, F.lit(f"([a-z\\u00C0-\\u00FF]{{{MIN_LETTERS},}})"), F.lit(1))).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= MIN_COUNT)


def _candidates(words: DataFrame) -> DataFrame:
    """Words made by one edit that pass the filters: ``word``, ``n`` and ``near``."""
    spark = words.sparkSession
    lengths = words.groupBy(F.least(F.length("word"), F.lit(MAX_SHARD)).alias("shard")).count().collect()
    n_passes = max(1, ceil(sum(row["count"] for row in lengths) / PASS_WORDS))
    shards, n_blocks = {}, 0
    for shard, count in lengths:
        shards[shard] = n_blocks, ceil(count / n_passes / BLOCK_WORDS)
        n_blocks += shards[shard][1]
    letters = words.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct().where("letter != ''")
    alphabet = np.sort([ord(row.letter) for row in letters.collect()]).astype(np.uint32)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = Letters(batch.column(0).to_pylist())
            turn, block, bits = _blocks(own.hashes, own.sizes, shards, n_passes)
            yield pa.RecordBatch.from_pydict({"turn": turn, "block": block, "bits": bits.view(np.int64)})

    marks = words.select("word").mapInArrow(place, "turn long, block long, bits long")

    def probe(turn: int) -> DataFrame:
        marked = marks.where(F.col("turn") == turn).groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
        filters = np.zeros(n_blocks, np.uint64)
        filters[marked["block"].to_numpy()] = marked["bits"].to_numpy().view(np.uint64)
        shared = spark.sparkContext.broadcast(filters)

        def passing(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
            own_turn, block, bits = _blocks(hashes, sizes, shards, n_passes)
            return np.flatnonzero((own_turn == turn) & (block >= 0) & (shared.value[block] & bits == bits))

        def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts, counts = batch.column(0).to_pylist(), batch.column(1).to_numpy()
                own = Letters(texts)
                for low in range(0, len(own.points), PROBE_LETTERS):
                    at = np.arange(low, min(low + PROBE_LETTERS, len(own.points)))
                    found = at[passing(own.deleted(at), own.sizes[own.word[at]] - 1)]
                    row, letter = np.nonzero(alphabet[None, :] > own.points[at][:, None])
                    kept = passing(own.replaced(at[row], alphabet[letter]), own.sizes[own.word[at[row]]])
                    places = np.concatenate([found, at[row[kept]]])
                    added = [""] * len(found) + [chr(x) for x in alphabet[letter[kept]]]
                    word, place = own.word[places], own.place[places]
                    near = [texts[w][:i] + new + texts[w][i + 1:] for w, i, new in zip(word, place, added, strict=True)]
                    yield pa.RecordBatch.from_pydict({"word": pa.array([texts[w] for w in word], pa.string()), "n": counts[word], "near": pa.array(near, pa.string())})

        return words.select("word", "n").mapInArrow(edits, "word string, n long, near string")

    found = probe(0)
    for turn in range(1, n_passes):
        found = found.union(probe(turn))
    return found


def spelling_variants(documents: DataFrame) -> DataFrame:
    """Group the words of all documents by spelling.

    ``documents`` has ``text``.  Words are runs of Latin letters (A-Z in lower case) with at
    least six letters and five occurrences.  Two are near if one inserted, deleted or
    replaced letter turns one into the other.  Returns one row per word: ``form`` (its most
    frequent near word, the first in code-point order among equals, if at least five times
    as frequent, else null), ``root`` (the last word when following forms, or the word
    itself), ``n`` (occurrences), ``n_near`` (near words) and ``form_n`` (occurrences of the
    form).  Null and empty texts have no words; repeated rows count each time.
    """
    words = cut_lineage(vocabulary(documents))
    near = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = _candidates(words).distinct().join(near, "near")
    both = pairs.select("word", "near", "near_n").union(pairs.select("near", "word", "n"))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    best = best.select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.col1")).alias("form_n"))
    is_form = F.col("form_n") >= FORM_RATIO * F.col("n")
    found = cut_lineage(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), *[F.when(is_form, F.col(c)).alias(c) for c in ("form", "form_n")]))

    # Each form is five times as frequent, so no chain has over 27 steps; five doublings cover 32.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(5):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = cut_lineage(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
