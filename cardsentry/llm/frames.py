"""Shared pieces of the text jobs: per-text columns, samples, lineage cuts and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardsentry.llm.textarrays import Block, text_blocks
from cardsentry.session import cut_lineage


def with_text_columns(texts: DataFrame, text_col: str, fields: str,
                      compute: Callable[[Block], Sequence], keep_text: bool = False) -> DataFrame:
    """Replace the text column by columns that ``compute`` derives from whole texts.

    ``fields`` is the DDL of the new columns; ``compute`` takes a block of texts
    and returns one array per field.  All other columns pass through, and so does
    the text with ``keep_text``.
    """
    kept = [name for name in texts.columns if keep_text or name != text_col]
    read = kept if keep_text else [*kept, text_col]
    added = StructType.fromDDL(fields)
    schema = StructType([texts.schema[name] for name in kept] + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(read.index(text_col))):
                arrays = [batch.column(i)[block.rows] for i in range(len(kept))]
                arrays += [value if isinstance(value, pa.Array) else pa.array(value) for value in compute(block)]
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return texts.select(read).mapInArrow(run, schema)


def lowest_hashed(rows: DataFrame, id_col: str, size: int) -> DataFrame:
    """Up to ``size`` rows, those whose ids hash lowest.

    Hashes spread evenly, so a first cut at twice the needed share leaves about
    2 * ``size`` rows to sort, however many tasks read the table.
    """
    order = F.xxhash64(id_col)
    known = rows.where(F.col(id_col).isNotNull())
    total = known.count()
    if total > 2 * size:
        rows = known.where(order < F.lit(2 * size * 2**64 // total - 2**63))
    return rows.orderBy(order, id_col).limit(size)


def on_whole_rows(documents: DataFrame, needed: Sequence[str], select: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``select`` keeps or changes, with all columns of ``documents``.

    ``select`` gets the needed columns and all others as one, ``others``, so whatever
    columns it adds for itself can't clash with those of the documents.
    """
    others = [F.col(f"`{name}`") for name in documents.columns if name not in needed]
    found = select(documents.select(*needed, F.struct(*others or [F.lit(0).alias("none")]).alias("others")))
    return found.select(*[F.col(name) if name in needed else F.col("others")[name].alias(name) for name in documents.columns])


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``links`` has two long columns.  Returns (node, root) for all nodes but the
    roots themselves.  Links are rewired towards ever smaller neighbours, first
    those of larger nodes, then those of smaller ones, until every node points at
    its root; the number of passes grows with the logarithm of the longest chain.
    """
    a, b = (F.col(name) for name in links.columns)
    pairs = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node != root")
    pairs = cut_lineage(pairs.distinct())
    before = _content(pairs)
    while before[0]:
        both = pairs.union(pairs.select("root", "node"))
        lowest = both.groupBy("node").agg(F.min("root").alias("low"))
        wide = (both.where("root > node").join(lowest, "node")
                .select(F.col("root").alias("node"), F.least("low", "node").alias("root")).distinct())
        lowest = wide.groupBy("node").agg(F.min("root").alias("low"))
        near = wide.join(lowest, "node").where("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        pairs = cut_lineage(near.union(lowest).distinct())
        after = _content(pairs)
        if after == before:
            break
        before = after
    return pairs


def _content(pairs: DataFrame) -> tuple:
    """Row count and an order-independent sum that tells two sets of pairs apart."""
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
