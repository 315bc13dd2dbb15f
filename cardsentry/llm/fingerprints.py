"""Document fingerprints that add up: a homomorphic hash of a text's paragraphs.

A paragraph is hashed into a wide vector of numbers and a text's fingerprint is the
sum of its paragraphs' vectors, each component modulo a power of two.  The order of
paragraphs doesn't matter, equal texts have equal fingerprints, and adding or
subtracting a paragraph's vector inserts or deletes it.

The vector has two parts.  Sixteen components are bits of the whole paragraph's
hashes and tell texts apart.  The others come from its overlapping runs of three
words: each run adds 0 or 1 to every one of 64 components by a bit of its hash.  Two
texts that share many runs have similar components, so the cosine of these, after
centring, measures how alike the texts are; its standard error is about 0.12.

Everything is built from column expressions.
"""

from __future__ import annotations

from math import ceil, sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARAGRAPH_END = "\n"
WHITE_SPACE = r"[\x20\x09-\x0D]+"
RUN_WORDS = 3
#: Components from whole paragraphs, two for each hash, and from runs of words, one for each bit of a hash.
EXACT, ALIKE = 16, 64
#: Runs that are summed in eight-bit parts of a long before these are added up: no part can overflow.
BATCH_RUNS = 127
_HALF = (1 << 32) - 1
_LOW_BITS = 0x0101010101010101
#: Rows of one ordered stretch of ids, and the most stretches to look through per level.
STRETCH_ROWS, MAX_FANOUT = 1000, 256


def _once(value: Column, use) -> Column:
    """Evaluate ``value`` once and hand it to an expression that needs it several times."""
    return F.transform(F.array(value), use)[0]


def _sum(values: Column, field: int, shift: int, mask: int) -> Column:
    """Sum over an array of arrays of some bits of one field, modulo 2**32."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, x: (
        total + F.shiftrightunsigned(x[field], shift).bitwiseAND(F.lit(mask))).bitwiseAND(F.lit(_HALF)))


def _spread_sum(hashes: Column, bit: int) -> Column:
    """Sums of every eighth bit of the hashes from ``bit`` on, each in its own eight bits of one long."""
    return F.aggregate(hashes, F.lit(0).cast("long"), lambda total, h: total + F.shiftrightunsigned(h, bit).bitwiseAND(F.lit(_LOW_BITS)))


def run_hashes(text: Column) -> Column:
    """Hashes of all runs of three words within a paragraph; a shorter paragraph is one run."""

    def runs(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - RUN_WORDS, F.lit(0)))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(RUN_WORDS)]))

    paragraphs = F.filter(F.split(text, PARAGRAPH_END), lambda p: p.rlike(r"[^\x20\x09-\x0D]"))
    return F.flatten(F.transform(paragraphs, lambda p: _once(F.filter(F.split(p, WHITE_SPACE), lambda w: w != ""), runs)))


def _bit_counts(hashes: Column) -> Column:
    """For each of 64 bits, how many of the hashes have it."""
    batches = F.transform(F.sequence(F.lit(0), F.floor(F.size(hashes) / BATCH_RUNS).cast("int")),
                          lambda i: F.slice(hashes, i * BATCH_RUNS + 1, F.lit(BATCH_RUNS)))
    sums = F.transform(batches, lambda batch: F.array(*[_spread_sum(batch, bit) for bit in range(8)]))
    return _once(sums, lambda parts: F.array(*[_sum(parts, bit % 8, bit - bit % 8, 255) for bit in range(ALIKE)]))


def fingerprint_vector(text: Column) -> Column:
    """The fingerprint as an array of longs: 16 sums of paragraph hashes, the number of runs, 64 sums of their bits."""
    paragraphs = F.transform(F.filter(F.split(text, PARAGRAPH_END), lambda p: p != ""),
                             lambda p: F.array(*[F.xxhash64(F.lit(i), p) for i in range(EXACT // 2)]))
    exact = _once(paragraphs, lambda hashes: F.array(*[_sum(hashes, i // 2, 32 * (i % 2), _HALF) for i in range(EXACT)]))
    alike = _once(run_hashes(text), lambda hashes: F.concat(F.array(F.size(hashes).cast("long")), _bit_counts(hashes)))
    return F.concat(exact, alike)


def combine(left: Column, right: Column, sign: int = 1) -> Column:
    """Fingerprint vector after inserting (``sign`` 1) or deleting (-1) the paragraphs of another."""
    return F.zip_with(left, right, lambda a, b: (a + sign * b).bitwiseAND(F.lit(_HALF)))


def _components(vector: Column) -> Column:
    """The components of the runs, centred: runs whose bit is 1 minus those whose bit is 0."""
    return F.transform(F.slice(vector, EXACT + 2, ALIKE), lambda x: (2 * x - vector[EXACT]).cast("double"))


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def likeness(left: Column, right: Column) -> Column:
    """How alike two fingerprint vectors are, 0 to 1: equal vectors give 1, also those of empty texts."""

    def cosine(pair: Column) -> Column:
        norm = F.sqrt(_dot(pair["a"], pair["a"]) * _dot(pair["b"], pair["b"]))
        return F.when(norm > 0, _dot(pair["a"], pair["b"]) / norm).otherwise(0.0)

    alike = _once(F.struct(_components(left).alias("a"), _components(right).alias("b")), cosine)
    return F.when(left == right, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), alike)))


def as_text(vector: Column) -> Column:
    """A fingerprint vector as one string: lower-case hexadecimal numbers joined by points."""
    return F.array_join(F.transform(vector, lambda x: F.lower(F.hex(x))), ".")


def with_next_row(texts: DataFrame, derived: dict[str, Column]) -> DataFrame:
    """Add the derived columns, and ``next_<name>`` for these and the text: those of the next larger ``doc_id``.

    The last row gets the first one's.  Rows are dealt to ordered stretches of ids by approximate quantiles, so no
    single task orders them all.  Each stretch also gets the first text of the
    stretch after it.  Rows that repeat an id are ordered by text; null ids come
    first and are never the next of the last row.
    """
    n_rows = texts.count()
    fanout = min(MAX_FANOUT, max(1, ceil(sqrt(n_rows / STRETCH_ROWS))))
    shares = [i / fanout ** 2 for i in range(fanout ** 2)]
    edges = texts.agg(F.percentile_approx("doc_id", shares, max(10_000, 2 * fanout ** 2)).alias("e")).first()["e"] or [0] * fanout ** 2
    groups = [edges[i:i + fanout] for i in range(0, len(edges), fanout)]
    reached = lambda array: F.size(F.filter(array, lambda edge: edge <= F.col("doc_id")))
    outer = F.greatest(F.lit(1), F.coalesce(reached(F.lit([g[0] for g in groups])), F.lit(1)))
    fine = F.element_at(F.array(*[F.lit(g) for g in groups]), outer)
    dealt = texts.withColumn("stretch", outer * (fanout + 1) + F.coalesce(reached(fine), F.lit(0)))

    # At most one row per stretch from here to the join, so this single ordered window and the broadcast are bounded.
    firsts = dealt.groupBy("stretch").agg(F.min("doc_id").alias("first"))
    order = Window.partitionBy(F.lit(0)).orderBy("stretch")
    after = firsts.withColumn("after", F.coalesce(F.lead("first").over(order), F.min("first").over(Window.partitionBy(F.lit(0)))))
    heads = (texts.join(F.broadcast(after.select("stretch", F.col("after").alias("doc_id"))), "doc_id")
             .select(*texts.columns, "stretch", F.lit(1).alias("borrowed")))
    rows = dealt.withColumn("borrowed", F.lit(0)).unionByName(heads).withColumns(derived)
    order = Window.partitionBy("stretch").orderBy("borrowed", "doc_id", "text")
    following = {f"next_{name}": F.lead(name).over(order) for name in ["text", *derived]}
    return rows.withColumns(following).where("borrowed = 0").drop("stretch", "borrowed")


def fingerprint_edits(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and an edit of it that swaps its second half for the next text's start.

    Returns one row per input row: ``doc_id``, ``n_chars``, ``edited_sha256``,
    both fingerprints, and the likeness of the text's fingerprint to the edited
    text's (``near_edited``) and to the next text's (``near_next``).  Null texts
    count as empty.  Other columns are ignored.
    """
    texts = documents.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - half), F.substring(F.col("next_text"), F.lit(1), half))
    rows = with_next_row(texts, {"vector": fingerprint_vector(F.col("text"))}).withColumn("edited", edited)
    # Exploding an array of one keeps the optimizer from copying the vector's expression into each use.
    rows = rows.withColumn("changed", F.explode(F.array(fingerprint_vector(F.col("edited")))))
    return rows.select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                       as_text(F.col("vector")).alias("fingerprint"), as_text(F.col("changed")).alias("edited_fingerprint"),
                       likeness(F.col("vector"), F.col("changed")).alias("near_edited"),
                       likeness(F.col("vector"), F.col("next_vector")).alias("near_next"))
