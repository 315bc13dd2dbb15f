"""Sampling a corpus to target shares of sources, languages and topics.

Documents fall into cells of one source, language and topic.  Iterative
proportional fitting rakes the cells' token weights: it scales them to the target
shares of the sources, then of the languages, then of the topics, and repeats
until all three hold.  A cell's factor against the largest common factor is the
probability with which its documents are sampled, so the sample has the target
shares and no document is repeated.  The rarest cells would need copies to reach
theirs; they are taken whole.  Only the table of cells is ever raked.

Everything is built from column expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.llm.frames import cut_lineage, on_whole_rows

#: A dimension's target share of tokens is its own share to this power, then scaled to sum to 1.
EVENNESS = 0.8
ROUNDS = 6
#: Cells with the highest factors that hold this share of tokens are taken whole, so that a
#: rare cell doesn't thin out all others.
RARE_SHARE = 0.01
BYTES_PER_TOKEN = 4
DIMENSIONS = ("source", "lang", "topic")

#: Topics and the words that mark them; the first that occurs counts.
TOPIC_MARKERS = {
    "legal": ("icensed under", "opyright", "ights reserved"),
    "table": (" | ",),
    "contact": ("@", "+1 ("),
}


def topic_of(text: Column) -> Column:
    """A coarse topic from marker words; ``general`` where none occurs."""
    topic = F.lit("general")
    for name, markers in reversed(TOPIC_MARKERS.items()):
        topic = F.when(reduce(lambda a, b: a | b, [F.contains(text, F.lit(m)) for m in markers]), name).otherwise(topic)
    return topic


def _with_cells(documents: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return documents.withColumns({
        "mix_source": F.coalesce(F.col("source").cast("string"), F.lit("")), "mix_lang": F.coalesce(F.col("lang").cast("string"), F.lit("")),
        "mix_topic": topic_of(text), "mix_tokens": F.ceil(F.octet_length(text) / BYTES_PER_TOKEN)})


def raked_factors(cells: DataFrame, targets: dict[str, DataFrame] | None = None) -> DataFrame:
    """Sampling probability of each cell from its token weight.

    ``targets`` may give, per dimension, a frame of (value, share); other dimensions
    aim at their own shares made more even.  Values without a target get nothing.
    """
    everything = Window.partitionBy(F.lit(0))  # cells only: a small table whatever the number of documents
    total = F.sum("tokens").over(everything)
    frame = cells.withColumn("factor", F.lit(1.0))
    for name in DIMENSIONS:
        own = Window.partitionBy(name)
        if targets and name in targets:
            frame = frame.join(targets[name].toDF(name, f"{name}_target"), name, "left").fillna(0.0, [f"{name}_target"])
        else:
            share = F.try_divide(F.sum("tokens").over(own), total)
            # Each cell adds its part of the powered share, so that the parts of all cells sum to the scale.
            frame = (frame.withColumn("share", share)
                     .withColumn("scale", F.try_divide(F.sum(F.when(F.col("share") > 0, F.pow("share", F.lit(EVENNESS - 1)) * F.col("tokens"))).over(everything), total))
                     .withColumn(f"{name}_target", F.coalesce(F.try_divide(F.pow("share", F.lit(EVENNESS)), F.col("scale")), F.lit(0.0))).drop("share", "scale"))
    frame = cut_lineage(frame)
    for turn in range(ROUNDS):
        for name in DIMENSIONS:
            weight = F.sum(F.col("tokens") * F.col("factor")).over(Window.partitionBy(name))
            frame = frame.withColumn("factor", F.when(weight > 0, F.col("factor") * F.col(f"{name}_target") / weight).otherwise(0.0))
        if turn % 2:
            frame = cut_lineage(frame)
    # The factor up to which the cells hold nearly all tokens stands for certainty.
    below = F.sum("tokens").over(Window.partitionBy(F.lit(0)).orderBy("factor").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    whole = F.min(F.when(F.col("below") >= (1 - RARE_SHARE) * total, F.col("factor"))).over(everything)
    return (frame.withColumn("below", below).withColumn("whole", whole)
            .select(*DIMENSIONS, F.least(F.lit(1.0), F.coalesce(F.try_divide("factor", "whole"), F.lit(0.0))).alias("probability")))


def mix_probabilities(documents: DataFrame, targets: dict[str, DataFrame] | None = None, seed: int = 0) -> DataFrame:
    """Add ``topic``, ``n_tokens``, ``probability`` and ``sampled`` to the ids of all documents.

    Token counts are estimated from the bytes of whole texts.  A document is
    sampled if a hash of its id and the seed falls below its probability, so a
    rerun gives the same sample and rows that repeat an id go together.  Null
    sources and languages count as values of their own; documents without text
    weigh nothing and follow their cell.
    """
    rows = _with_cells(documents.select("doc_id", "text", "source", "lang")).select(
        "doc_id", *[F.col(f"mix_{name}").alias(name) for name in DIMENSIONS], F.col("mix_tokens").alias("n_tokens"))
    cells = cut_lineage(rows.groupBy(*DIMENSIONS).agg(F.sum("n_tokens").alias("tokens")))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / F.lit(float(1 << 53))
    return (rows.join(raked_factors(cells, targets), [*DIMENSIONS], "left")
            .withColumn("probability", F.coalesce("probability", F.lit(0.0)))
            .withColumn("sampled", draw < F.col("probability"))
            .select("doc_id", *DIMENSIONS, "n_tokens", "probability", "sampled"))


def sample_mix(documents: DataFrame, targets: dict[str, DataFrame] | None = None, seed: int = 0) -> DataFrame:
    """The sampled documents themselves, with all their columns."""
    return on_whole_rows(documents, ["doc_id", "text", "source", "lang"], lambda rows: _sampled(rows, targets, seed))


def _sampled(documents: DataFrame, targets: dict[str, DataFrame] | None, seed: int) -> DataFrame:
    keys = _with_cells(documents)
    cells = cut_lineage(keys.groupBy(*[F.col(f"mix_{name}").alias(name) for name in DIMENSIONS]).agg(F.sum("mix_tokens").alias("tokens")))
    factors = raked_factors(cells, targets).toDF(*[f"mix_{name}" for name in DIMENSIONS], "mix_probability")
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / F.lit(float(1 << 53))
    return keys.join(factors, [f"mix_{name}" for name in DIMENSIONS]).where(draw < F.col("mix_probability")).select(documents.columns)
