"""Passages that documents share, found by content-defined chunking.

A gear hash rolls over the bytes of each text.  Of every eight neighbouring words, the
one with the smallest hash of the 16 bytes before it starts a new chunk.  So the cuts
depend on nearby content only, text inserted or deleted elsewhere doesn't move them, and
every stretch of 50 words holds two whole chunks.  Pairs of neighbouring chunks that an
earlier document holds too are found by digest.  From there the texts are compared
word by word, so passages have their true ends, and only then short ones are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.llm.frames import cut_lineage, with_text_columns
from cardsentry.llm.textarrays import Block, mix, text_blocks, white_space, word_starts, words

#: Words among which one cut is made; no chunk is longer.
CUT_WORDS = 8
WINDOW_BYTES = 16
#: Words compared beyond either end of a run of equal chunks.
REACH = 60
#: Shorter stretches are phrases, not passages.
MIN_PASSAGE_WORDS = 50
#: Words that equal chunks cover at least in every shared stretch of that length: 16 bytes are at most nine words,
#: cuts agree from eight words within either end, and chunks have up to eight words.
LEAST_EQUAL_WORDS = MIN_PASSAGE_WORDS - 9 - 2 * (CUT_WORDS - 1) - 2 * (CUT_WORDS - 1)

_GEAR = np.random.default_rng(11).integers(0, 2**32, 256, dtype=np.uint32)
_PLACES = np.random.default_rng(12).integers(0, 2**63, 4 * CUT_WORDS, dtype=np.uint64) | np.uint64(1)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Rolling hash of the 16 bytes that end at each position: h = (h << 1) + gear[byte], modulo 2**32."""
    rolled = _GEAR[data]
    width = 1
    while width < WINDOW_BYTES:  # two neighbouring windows make one of twice the width
        wider = rolled.copy()
        wider[width:] += rolled[:-width] << np.uint32(width)
        rolled, width = wider, 2 * width
    return rolled


def _earlier_equals(text: np.ndarray, values: np.ndarray) -> np.ndarray:
    """How often each value occurs before in its text."""
    order = np.lexsort((values, text))
    place = np.arange(len(order))
    opens = np.ones(len(order), bool)
    opens[1:] = (values[order][1:] != values[order][:-1]) | (text[order][1:] != text[order][:-1])
    counts = np.zeros(len(order), np.uint64)
    counts[order] = place - np.maximum.accumulate(np.where(opens, place, 0)) if len(order) else 0
    return counts


def chunk_columns(block: Block) -> list:
    """Digests of the pairs of neighbouring chunks of each text, their first words, and word counts of the first chunk and the pair."""
    starts = word_starts(block)
    hashes, bounds = words(block)
    text = np.repeat(np.arange(block.n_texts), np.diff(bounds))
    cut = np.ones(len(starts), bool)
    cut[1:] = text[1:] != text[:-1]
    if len(starts) >= CUT_WORDS:
        # The first bytes of a text have no full window before them, so they cut only for want of others.
        rolled = np.where(starts - block.bounds[text] >= WINDOW_BYTES, mix(gear_hashes(block.data)[starts - 1].astype(np.uint64)), np.uint64(2**64 - 1))
        lowest = np.lib.stride_tricks.sliding_window_view(rolled, CUT_WORDS).argmin(axis=1)
        whole = np.flatnonzero(text[:len(lowest)] == text[CUT_WORDS - 1:])
        cut[whole + lowest[whole]] = True
    first = np.flatnonzero(cut)
    sizes = np.diff(np.append(first, len(starts)))
    place = np.arange(len(starts)) - np.repeat(first, sizes)
    digests = mix(np.add.reduceat(hashes * _PLACES[place], first)) if len(first) else np.zeros(0, np.uint64)
    paired = np.flatnonzero(text[first[:-1]] == text[first[1:]])
    ends = np.searchsorted(first[paired], bounds).astype(np.int32)
    pairs = mix(digests[paired] * _PLACES[0] + digests[paired + 1])
    pairs = mix(pairs + _earlier_equals(text[first[paired]], pairs) * _PLACES[1])
    counts = first[paired] - bounds[text[first[paired]]], sizes[paired], sizes[paired] + sizes[paired + 1]
    return [pa.ListArray.from_arrays(ends, values) for values in (pairs.view(np.int64), *(count.astype(np.int32) for count in counts))]


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each asked place of a text, the words around it and where they stand.

    ``ahead`` asks for the words from the place on and the characters at which each ends,
    otherwise for those before it, nearest first, and the characters at which they begin.  The
    first character given is that of the place itself.
    """
    for batch in batches:
        asked = batch.column("asked").to_pylist()
        for block in text_blocks(batch.column("text")):
            starts, (hashes, bounds) = word_starts(block), words(block)
            white = np.append(white_space(block.data), True)
            white[block.bounds] = True
            breaks = np.flatnonzero(white)
            stops = breaks[np.searchsorted(breaks, starts, "right")]
            characters = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
            rows = []
            for row, (low, high) in enumerate(zip(bounds[:-1], bounds[1:], strict=True), block.rows.start):
                origin = characters[block.bounds[row - block.rows.start]]
                for place, ahead in asked[row]:
                    at = low + place
                    if ahead:
                        end = min(at + REACH, high)
                        near, edges = hashes[at:end], stops[at - 1:end]
                    else:
                        begin = max(at - REACH, low)
                        near, edges = hashes[begin:at][::-1], starts[begin:at + 1][::-1]
                    rows.append((batch.column("doc_id")[row].as_py(), batch.column("text_key")[row].as_py(), place, ahead, (near >> np.uint64(32)).astype(np.uint32).view(np.int32), (characters[edges] - origin).astype(np.int32)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(list(x)) for x in zip(*rows, strict=True)], names=["doc_id", "text_key", "place", "ahead", "near", "edges"])


def text_key(text: Column) -> Column:
    """A short hash that tells the texts of rows that share an id apart; short, since it goes with every chunk."""
    return F.xxhash64(text).bitwiseAND(F.lit(2**24 - 1))


def _packed(key: Column, word: Column, size: Column, span: Column) -> Column:
    """Text key, first word and the sizes of both chunks in one long, ordered by key and word: it is shuffled with every chunk."""
    return F.shiftleft(key.cast("long"), 38) + F.shiftleft(word.cast("long"), 8) + F.shiftleft(size.cast("long"), 4) + (span - size)


def _unpacked(place: Column) -> dict[str, Column]:
    bits = lambda shift, width: F.shiftright(place, shift).bitwiseAND(F.lit((1 << width) - 1))
    size = bits(4, 4).cast("int")
    return {"text_key": F.shiftright(place, 38), "word": bits(8, 30).cast("int"), "size": size, "span": size + bits(0, 4).cast("int")}


def shared_passages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages of at least 50 words that a document with a smaller id also holds.

    Returns one row per passage and document: ``doc_id``, ``first_doc_id`` (the smallest id
    that holds it), ``begin`` and ``end`` in characters, ``end`` exclusive, ``n_words`` and
    ``text_key`` (a hash of the text, which tells rows that share an id apart).  The first
    holder and texts that share nothing have no rows.  What a text repeats counts as often
    as an earlier text repeats it too: the second copy is compared with the second there.
    Letter case A-Z and the amount of white space don't matter.  Where parts of a
    passage have different first holders, each part has a row, and these may overlap; a
    passage can be missed if each few words of it stand in still earlier documents, always
    in stretches of less than 50 words.
    Rows without id or text are skipped, and equal rows count once.
    """
    texts = (documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null and text is not null")
             .withColumn("text_key", text_key(F.col("text"))))
    chunked = with_text_columns(texts, "text", "digest array<long>, word array<int>, size array<int>, span array<int>", chunk_columns)
    chunks = chunked.select("doc_id", "text_key", F.inline(F.arrays_zip("digest", "word", "size", "span"))).select(
        "digest", "doc_id", _packed(F.col("text_key"), F.col("word"), F.col("size"), F.col("span")).alias("place"))
    # A text has each digest once, so even a very common one has no more rows than there are texts.
    earliest = Window.partitionBy("digest").orderBy("doc_id", "place").rowsBetween(Window.unboundedPreceding, 0)
    holders = chunks.withColumns({"first_doc_id": F.first("doc_id").over(earliest), "first_place": F.first("place").over(earliest)})
    own, first = _unpacked(F.col("place")), _unpacked(F.col("first_place"))
    repeats = holders.where((F.col("doc_id") != F.col("first_doc_id")) | (own["text_key"] != first["text_key"])).select(
        "doc_id", *[value.alias(name) for name, value in own.items()], "first_doc_id", first["text_key"].alias("first_key"),
        (own["word"] - first["word"]).alias("shift")).repartition("doc_id", "text_key").dropDuplicates(["doc_id", "text_key", "word"])
    text = Window.partitionBy("doc_id", "text_key")
    stretch = repeats.withColumn("stretch", F.col("word") + F.col("size") - F.sum("size").over(text.orderBy("word")))
    within = Window.partitionBy("doc_id", "text_key", "stretch")
    repeats = (stretch.withColumn("reach", F.max(F.col("word") + F.col("span")).over(within) - F.min("word").over(within))
               .where(F.col("reach") >= LEAST_EQUAL_WORDS).drop("stretch", "reach"))

    # Neighbouring chunks that are neighbours in the first holder too make a run.
    pair = ["doc_id", "text_key", "first_doc_id", "first_key", "shift"]
    so_far = F.sum("size").over(Window.partitionBy(*pair).orderBy("word"))
    runs = cut_lineage(repeats.withColumn("run", F.col("word") + F.col("size") - so_far).groupBy(*pair, "run")
                       .agg(F.min("word").alias("low"), F.max(F.col("word") + F.col("span")).alias("high")).drop("run"))

    ends = runs.select("*", F.inline(F.array(*[F.struct(F.col(side).cast("int").alias("place"), F.lit(side == "high").alias("ahead")) for side in ("low", "high")])))
    asked = ends.select("doc_id", "text_key", "place", "ahead").union(ends.select("first_doc_id", "first_key", (F.col("place") - F.col("shift")).cast("int"), "ahead"))
    asked = asked.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("place", "ahead")).alias("asked"))
    wanted = texts.join(asked, ["doc_id", "text_key"]).dropDuplicates(["doc_id", "text_key"]).withColumn(
        "asked", F.transform("asked", lambda x: F.array(x["place"], x["ahead"].cast("int"))))
    around = cut_lineage(wanted.select("doc_id", "text_key", "text", "asked").withColumn("doc_id", F.col("doc_id").cast("long"))
                         .mapInArrow(_surroundings, "doc_id long, text_key long, place long, ahead long, near array<int>, edges array<int>"))

    theirs = around.select(F.col("doc_id").alias("first_doc_id"), F.col("text_key").alias("first_key"), F.col("place").alias("first_place"), "ahead", F.col("near").alias("their_near"))
    both = (ends.withColumn("ahead", F.col("ahead").cast("int")).withColumn("first_place", (F.col("place") - F.col("shift")).cast("int"))
            .join(around, ["doc_id", "text_key", "place", "ahead"]).join(theirs, ["first_doc_id", "first_key", "first_place", "ahead"]))
    differs = F.array_position(F.zip_with("near", "their_near", lambda x, y: F.coalesce(x != y, F.lit(True))), True)
    equal = F.when(differs > 0, differs - 1).otherwise(F.size("near")).cast("int")
    side = lambda ahead, value: F.max(F.when(F.col("ahead") == ahead, value))
    spans = both.withColumns({"equal": equal, "edge": F.get("edges", equal)}).groupBy(*pair, "low", "high").agg(
        side(0, F.col("low") - F.col("equal")).alias("from"), side(1, F.col("high") + F.col("equal")).alias("to"), side(0, F.col("edge")).alias("begin"), side(1, F.col("edge")).alias("end"))

    # Runs that reach each other are one passage, interrupted by chunks that another document held first.
    order = Window.partitionBy(*pair).orderBy("from", "to")
    apart = F.coalesce(F.col("from") > F.max("to").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    return (spans.withColumn("apart", apart.cast("int")).withColumn("passage", F.sum("apart").over(order)).groupBy(*pair, "passage")
            .agg(F.min("begin").alias("begin"), F.max("end").alias("end"), (F.max("to") - F.min("from")).alias("n_words"))
            .where(F.col("n_words") >= MIN_PASSAGE_WORDS).select("doc_id", "first_doc_id", "begin", "end", "n_words", "text_key").distinct())


def without_shared_passages(documents: DataFrame) -> DataFrame:
    """Cut every shared passage out of all documents but the first that holds it."""
    spans = (shared_passages(documents).groupBy(F.col("doc_id").alias("span_id"), F.col("text_key").alias("span_key"))
             .agg(F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("spans")))

    @F.pandas_udf("string")
    def cut(text: pd.Series, spans: pd.Series) -> pd.Series:
        def one(text, spans):
            if text is None or spans is None:
                return text
            kept, at = [], 0
            for span in spans:
                kept.append(text[at:max(at, span["begin"])])
                at = max(at, span["end"])
            return "".join([*kept, text[at:]])
        return pd.Series([one(*pair) for pair in zip(text, spans, strict=True)], dtype=object)

    joined = documents.join(spans, (documents.doc_id == spans.span_id) & (text_key(documents.text) == spans.span_key), "left")
    return joined.select(*[cut(documents.text, spans.spans).alias("text") if name == "text" else documents[name] for name in documents.columns])
