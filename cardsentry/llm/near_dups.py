"""Near-duplicate documents by one-permutation MinHash.

Each text becomes the set of its distinct five-word shingles.  One hash function
deals the shingles into bins, the smallest value of each bin is the signature,
and empty bins borrow from others picked by a fixed random sequence (optimal
densification).  Four bins make a band; documents that agree on a band meet in a
bucket, where each is paired only with the bucket's smallest member, so a bucket
of n documents gives n - 1 candidate pairs.  The pairs join documents into
families that hold every pair that shares a bucket.  Inside a family the full
sets decide which documents are linked.

With 32 bands of four bins, two documents of similarity 0.75 share no bucket with
probability below 0.00001.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.frames import connected_components, cut_lineage, on_whole_rows, with_text_columns
from cardsentry.llm.textarrays import Block, mix, text_blocks, windows, words

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
BANDS, BINS_PER_BAND = 32, 4
BINS = BANDS * BINS_PER_BAND
#: Shingles of one family that a task holds at a time.
PART_SHINGLES = 2_000_000

_rng = np.random.default_rng(7)
_BORROW = _rng.integers(0, BINS, (4 * BINS, BINS))
_BAND_FACTORS = _rng.integers(1, 2**63, BINS, dtype=np.uint64) | np.uint64(1)


def shingle_sets(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and the bounds of each text within them."""
    shingles, bounds = windows(*words(block), SHINGLE_WORDS)
    for low, high in zip(bounds[:-1], bounds[1:], strict=True):
        shingles[low:high].sort()
    first = np.ones(len(shingles), bool)
    first[1:] = shingles[1:] != shingles[:-1]
    first[bounds[:-1][np.diff(bounds) > 0]] = True
    return shingles[first], np.concatenate([[0], np.cumsum(first)])[bounds]


def band_keys(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One key per band and text; texts without shingles get arbitrary keys."""
    n = len(bounds) - 1
    text = np.repeat(np.arange(n), np.diff(bounds))
    slot = text * BINS + (sets >> np.uint64(64 - (BINS - 1).bit_length())).astype(np.int64)
    lowest = np.ones(len(sets), bool)
    lowest[1:] = slot[1:] != slot[:-1]
    signature, full = np.zeros(n * BINS, np.uint64), np.zeros(n * BINS, bool)
    signature[slot[lowest]] = sets[lowest]
    full[slot[lowest]] = True
    empty = np.flatnonzero(~full & np.repeat(np.diff(bounds) > 0, BINS))
    for borrow in _BORROW:
        if not len(empty):
            break
        source = empty - empty % BINS + borrow[empty % BINS]
        found = full[source]
        signature[empty[found]] = signature[source[found]]
        empty = empty[~found]
    for at in empty:  # hardly ever: no pick hit a full bin
        row = slice(at - at % BINS, at - at % BINS + BINS)
        signature[at] = signature[row][full[row]][0]
    weighted = (mix(signature).reshape(n, BINS) * _BAND_FACTORS).reshape(n, BANDS, BINS_PER_BAND)
    return mix(weighted.sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _set_ids(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """64-bit identity of each set: equal sets, and only those, share it."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(sets, dtype=np.uint64)])[bounds]
    return mix((sums[1:] - sums[:-1]) + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _signatures(block: Block) -> list:
    sets, bounds = shingle_sets(block)
    keys = band_keys(sets, bounds)
    return [np.diff(bounds), _set_ids(sets, bounds),
            pa.ListArray.from_arrays(np.arange(block.n_texts + 1, dtype=np.int32) * BANDS, keys.ravel())]


def _linked(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all similar sets: every pair is compared unless links already join it."""
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order])
    names, flat = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    seen, group, links = np.zeros(len(names), bool), np.arange(len(order)), []
    for i in range(len(order)):
        # A set that is larger by more than the threshold allows can't be similar.
        end = int(np.searchsorted(sizes, sizes[i] * 100 // SIMILAR_PERCENT, "right"))
        if end <= i + 1 or (group[i + 1:end] == group[i]).all():
            continue
        own = flat[starts[i]:starts[i + 1]]
        seen[own] = True
        shared = np.add.reduceat(seen[flat[starts[i + 1]:starts[end]]], starts[i + 1:end] - starts[i + 1], dtype=np.int64)
        seen[own] = False
        union = sizes[i] + sizes[i + 1:end] - shared
        for j in np.flatnonzero(100 * shared >= SIMILAR_PERCENT * union) + i + 1:
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                links.append((order[i], order[j]))
    return links


def _family_links(members: pd.DataFrame) -> pd.DataFrame:
    """Links among the texts of one part of a family."""
    sets, nodes = [], []
    ids = members["node"].to_numpy()
    for block in text_blocks(pa.array(members["text"], pa.large_string())):
        found, bounds = shingle_sets(block)
        # A repeated id can bring in the text of another row; only the text that made the node counts.
        for i in np.flatnonzero(_set_ids(found, bounds) == ids[block.rows]):
            nodes.append(ids[block.rows][i])
            sets.append(found[bounds[i]:bounds[i + 1]])
    links = _linked(sets) if len(sets) > 1 else []
    return pd.DataFrame({"a": [nodes[i] for i, _ in links], "b": [nodes[j] for _, j in links]}, dtype="int64")


def _links(parts: DataFrame, documents: DataFrame) -> DataFrame:
    """Compare the members of every (family, part) group on their full sets."""
    texts = parts.join(documents, "doc_id").select("family", "part", "node", "text").dropDuplicates(["family", "part", "node", "text"])
    return texts.groupBy("family", "part").applyInPandas(_family_links, "a long, b long")


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents that share at least three quarters of their five-word shingles.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id reachable over links) and ``kept`` (whether that is the
    document's own id).  Texts without words, nulls included, are linked with
    nothing.  Rows that repeat an id are compared by their own texts.  A null id
    stays null; its text still links others.  Other columns are ignored.
    """
    found = _grouped(documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")))
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def _grouped(documents: DataFrame) -> DataFrame:
    """Set identity (``node``), group (``root``, null without words) and component of every row."""
    rows = cut_lineage(with_text_columns(documents, "text", "n_shingles long, node long, bands array<long>", _signatures))
    sets = (rows.where("n_shingles > 0 and doc_id is not null").groupBy("node")
            .agg(F.min(F.struct("doc_id", "n_shingles", "bands")).alias("first"))
            .select("node", "first.*"))
    keys = sets.select("node", F.explode("bands").alias("band"))
    buckets = keys.groupBy("band").agg(F.min("node").alias("centre"), F.max("node").alias("last")).where("centre != last")
    candidates = keys.join(buckets, "band").where("node != centre").select("node", "centre").distinct()

    families = connected_components(candidates)
    families = families.union(families.select("root", "root").distinct()).toDF("node", "family")
    members = families.join(sets.select("node", "doc_id", "n_shingles"), "node")
    sizes = members.groupBy("family").agg(F.ceil(F.sum("n_shingles") / PART_SHINGLES).alias("parts"))
    members = cut_lineage(members.join(sizes, "family").withColumn("part", F.pmod(F.xxhash64("node"), "parts")))

    # Every part also holds the family's centre, which joins the parts of most large families.
    spread = members.where("parts > 1 and node = family").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    links = cut_lineage(_links(members.union(spread).select("family", "part", "node", "doc_id").distinct(), documents))
    roots = connected_components(links)

    # Families of several parts that are still apart: compare each part with each other one.
    large = members.where("parts > 1")
    if not large.isEmpty():
        placed = large.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        apart = placed.groupBy("family").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("family")
        pairs = (large.join(apart, "family")
                 .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).where("other != part")
                 .withColumn("part", F.least("part", "other") * F.col("parts") + F.greatest("part", "other")))
        more = _links(pairs.select("family", "part", "node", "doc_id"), documents)
        roots = connected_components(links.union(more))

    placed = (rows.select("doc_id", "n_shingles", "node").join(roots, "node", "left")
              .withColumn("root", F.when(F.col("n_shingles") > 0, F.coalesce("root", "node"))))
    lowest = placed.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("lowest"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("lowest", "doc_id"))
    return placed.join(lowest, "root", "left").select("doc_id", "n_shingles", "node", "root", component.alias("component_id"))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """Keep one document of each group: the one with the smallest id.

    Rows that repeat an id are judged by their own texts, so each can stand for
    another group.  Texts without words have no duplicates, and rows without an id
    can't stand for a group, so all of these stay.
    """
    return on_whole_rows(documents, ["doc_id", "text"], _without_near_duplicates)


def _without_near_duplicates(documents: DataFrame) -> DataFrame:
    first = _grouped(documents.select("doc_id", "text")).where("doc_id = component_id")
    # Several texts of one id can be in the same group; one of them stands for it.
    chosen = cut_lineage(first.where("root is not null").groupBy("root").agg(F.min(F.struct("doc_id", "node")).alias("first")).select("first.*")
                         .union(first.where("root is null").select("doc_id", F.lit(None).cast("long"))))
    repeated = documents.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    single = documents.join(chosen, "doc_id", "left_semi").join(repeated, "doc_id", "left_anti")

    def own_sets(block: Block) -> list:
        sets, bounds = shingle_sets(block)
        return [np.diff(bounds), _set_ids(sets, bounds)]

    several = with_text_columns(documents.join(repeated, "doc_id", "left_semi"), "text", "own_shingles long, own_node long", own_sets, keep_text=True)
    worded = several.where("own_shingles > 0").join(chosen.select("doc_id", F.col("node").alias("own_node")), ["doc_id", "own_node"], "left_semi")
    several = worded.dropDuplicates(["doc_id", "own_node"]).unionByName(several.where("own_shingles = 0"))
    return single.select(documents.columns).union(several.select(documents.columns)).union(documents.where("doc_id is null"))
