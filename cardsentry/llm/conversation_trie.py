"""Prefix trie of conversations, many of which continue the start of another one.

Every turn becomes an affine map x -> a * x + b modulo 2**64 with constants taken
from its SHA-256, and a sequence of turns becomes the product of its maps.  Such
products form a group: the product of any stretch follows from the running products
at its two ends, and the product of a conversation that starts like another one from
those of both parts.  So one running product over all turns, in order, is enough to
name every prefix of every conversation, and no rebuilt text is ever made.

A prefix is owned by the smallest conversation that starts with it.  The prefixes
that one conversation owns are always its longest ones, so each conversation adds to
the sums of all prefixes above without a walk through the trie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.frames import cut_lineage

#: Most turns that a conversation can take over from another one.
MAX_HEAD = 8
#: Conversation ids of one prefix are joined in cells of this many numbers.
CELL_BITS = 12

NODE = ["depth", "a", "b"]
_NO_ENDS = hashlib.sha256(b"").hexdigest()

Product = tuple[np.ndarray, np.ndarray]


def compose(first: Product, then: Product) -> Product:
    """Product of two stretches of turns, the earlier one first."""
    return first[0] * then[0], first[1] + first[0] * then[1]


def inverse(product: Product) -> Product:
    """The product that cancels another one; factors are odd, so it always exists."""
    a, b = product
    turned = a.copy()
    for _ in range(5):  # each step doubles the number of right bits, of which three are right at first
        turned *= np.uint64(2) - a * turned
    return turned, -turned * b


def _unsigned(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).to_numpy(zero_copy_only=False).view(np.uint64)


def _running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Running products, sizes and row numbers over the sorted turns of one partition."""
    part = TaskContext.get().partitionId()
    a, b, size, row, run, last = np.uint64(1), np.uint64(0), 0, 0, 0, None
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        conv = batch.column("conv_id").to_numpy()
        words = np.frombuffer(b"".join(batch.column("digest").to_pylist()), np.uint64).reshape(n, 4)
        products = np.cumprod(np.concatenate([[a], words[:, 0] | np.uint64(1)]), dtype=np.uint64)
        sums = np.cumsum(np.concatenate([[b], products[:-1] * words[:, 1]]), dtype=np.uint64)
        sizes = np.cumsum(np.concatenate([[size], batch.column("size").to_numpy()]))
        opens = np.ones(n, bool)
        opens[1:] = conv[1:] != conv[:-1]
        opens[0] = conv[0] != last
        order = np.arange(n)
        start = np.maximum.accumulate(np.where(opens, order, -1))
        runs = np.where(start >= 0, order - start + 1, order + 1 + run)
        yield pa.RecordBatch.from_pydict({
            "conv_id": conv, "part": np.full(n, part), "row": row + order + 1, "run": runs, "ref": words[:, 2].view(np.int64),
            "a0": products[:-1].view(np.int64), "b0": sums[:-1].view(np.int64), "size0": sizes[:-1],
            "a1": products[1:].view(np.int64), "b1": sums[1:].view(np.int64), "size1": sizes[1:]})
        a, b, size, row, run, last = products[-1], sums[-1], int(sizes[-1]), row + n, int(runs[-1]), conv[-1]


def _turns(conversations: DataFrame) -> DataFrame:
    """Every turn with its place in its conversation and the running products before and after it.

    Turns are sorted over all partitions, so even a conversation that holds most of
    them is dealt out.  One row per partition tells what the partitions before it add up to.
    """
    turns = conversations.where("conv_id is not null").select(
        "conv_id", "turn", *[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("role", "text")])
    digest = F.unhex(F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary"), 256))
    by_turn = F.col("turn").asc_nulls_first()
    rows = (turns.repartitionByRange("conv_id", by_turn).sortWithinPartitions("conv_id", by_turn, "role", "text")
            .select("conv_id", digest.alias("digest"), F.octet_length("text").cast("long").alias("size")))
    fields = "conv_id long, part long, row long, run long, ref long, a0 long, b0 long, size0 long, a1 long, b1 long, size1 long"
    rows = cut_lineage(rows.withColumn("conv_id", F.col("conv_id").cast("long")).mapInArrow(_running, fields))

    ends = rows.groupBy("part").agg(F.max_by(F.struct("conv_id", "row", "run", "a1", "b1", "size1"), "row").alias("end")).select("part", "end.*")
    carried = {}
    a, b, size, place, last = 1, 0, 0, 0, None
    for end in sorted(ends.collect()):
        carried[end.part] = (a, b, size, place, -1 if last is None else last)
        place = end.run + (place if end.run == end.row and end.conv_id == last else 0)
        a, b, size, last = a * end.a1 % 2**64, (b + a * end.b1) % 2**64, size + end.size1, end.conv_id

    def carry(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, at = np.unique(batch.column("part").to_numpy(), return_inverse=True)
            before = [carried[part] for part in parts]
            a, b = (np.array([x[i] for x in before], np.uint64)[at] for i in (0, 1))
            size, place, last = (np.array([x[i] for x in before], np.int64)[at] for i in (2, 3, 4))
            conv, row, run = (batch.column(name).to_numpy() for name in ("conv_id", "row", "run"))
            out = {"conv_id": conv, "place": run + np.where((row == run) & (conv == last), place, 0), "ref": batch.column("ref")}
            for side in "01":
                x, y = compose((a, b), (_unsigned(batch, "a" + side), _unsigned(batch, "b" + side)))
                out |= {"a" + side: x.view(np.int64), "b" + side: y.view(np.int64), "size" + side: size + batch.column("size" + side).to_numpy()}
            yield pa.RecordBatch.from_pydict(out)

    return rows.mapInArrow(carry, "conv_id long, place long, ref long, a0 long, b0 long, size0 long, a1 long, b1 long, size1 long")


def _named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Products of the prefix that ends with each turn, and of the one before it."""
    for batch in batches:
        head, skip, cut, before, after = ((_unsigned(batch, x + "_a"), _unsigned(batch, x + "_b")) for x in ("head", "skip", "cut", "before", "after"))
        link = compose(compose(inverse(skip), head), inverse(cut))
        a, b, parent_a, parent_b = (x.view(np.int64) for x in (*compose(link, after), *compose(link, before)))
        kept = {name: batch.column(name) for name in ("conv_id", "depth", "length", "total", "ref", "saved_before")}
        yield pa.RecordBatch.from_pydict(kept | {"a": a, "b": b, "parent_a": parent_a, "parent_b": parent_b})


def _members(turns: DataFrame, base: Column, n_head: Column) -> DataFrame:
    """One row per rebuilt conversation and prefix of it, the empty one included."""
    state = lambda side: F.struct(*[F.col(x + side).alias(x) for x in ("a", "b", "size")])
    nothing = F.struct(F.lit(1).cast("long").alias("a"), F.lit(0).cast("long").alias("b"), F.lit(0).cast("long").alias("size"))
    convs = turns.groupBy("conv_id").agg(
        F.max("place").alias("turns"), F.min_by(state("0"), "place").alias("start"), F.max("size1").alias("end"),
        F.sort_array(F.collect_list(F.when(F.col("place") <= MAX_HEAD, F.struct("place", "ref", state("0").alias("before"), state("1").alias("after"))))).alias("heads"))
    bases = convs.select(F.col("conv_id").alias("base_id"), F.col("heads").alias("base_heads"), F.col("start").alias("base_start"))
    convs = convs.withColumns({"base_id": base, "n_head": n_head.cast("int")}).join(bases, "base_id", "left")

    taken = F.least("n_head", F.coalesce(F.size("base_heads"), F.lit(0)))
    after = lambda heads, start, k: F.when(k > 0, F.get(heads, k - 1)["after"]).otherwise(F.col(start))
    convs = convs.withColumn("taken", F.when(F.col("base_heads").isNull(), 0).otherwise(taken))
    convs = convs.withColumns({
        "skip": F.coalesce("base_start", nothing),
        "head": F.coalesce(after(F.col("base_heads"), "base_start", F.col("taken")), nothing),
        "cut": after(F.col("heads"), "start", F.least("n_head", "turns").cast("int"))})
    convs = cut_lineage(convs.select(
        "conv_id", "n_head", "taken", "skip", "head", "cut", F.slice("base_heads", 1, F.col("taken")).alias("base_heads"),
        (F.col("taken") + F.greatest(F.col("turns") - F.col("n_head"), F.lit(0))).alias("length"),
        (F.col("head.size") - F.col("skip.size") + F.col("end") - F.col("cut.size")).alias("total")))

    def rows(frame: DataFrame, depth: Column, ref: Column, saved_before: Column, **states: Column) -> DataFrame:
        return frame.select("conv_id", depth.cast("long").alias("depth"), F.col("length").cast("long").alias("length"), "total", ref.alias("ref"), saved_before.alias("saved_before"),
                            *[value[x].alias(f"{name}_{x}") for name, value in states.items() for x in "ab"])

    zero = F.lit(0).cast("long")
    roots = rows(convs, zero, zero, zero, skip=nothing, head=nothing, cut=nothing, before=nothing, after=nothing)
    shared = convs.select("conv_id", "length", "total", "skip", F.explode("base_heads").alias("turn"))
    shared = rows(shared, F.col("turn.place"), F.col("turn.ref"), F.col("turn.before.size") - F.col("skip.size"),
                  skip=F.col("skip"), head=nothing, cut=nothing, before=F.col("turn.before"), after=F.col("turn.after"))
    own = turns.join(convs.drop("base_heads"), "conv_id").where("place > n_head")
    own = rows(own, F.col("place") - F.col("n_head") + F.col("taken"), F.col("ref"),
               F.col("head.size") - F.col("skip.size") + F.col("size0") - F.col("cut.size"),
               skip=F.col("skip"), head=F.col("head"), cut=F.col("cut"), before=state("0"), after=state("1"))
    fields = ("conv_id long, depth long, length long, total long, ref long, saved_before long, "
              "a long, b long, parent_a long, parent_b long")
    return cut_lineage(roots.union(shared).union(own).mapInArrow(_named, fields))


def _end_digests(members: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each prefix, fed cell by cell, so that no list is ever whole in memory."""
    cells = (members.where("depth = length").groupBy(*NODE, F.shiftright("conv_id", CELL_BITS).alias("cell"))
             .agg(F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda x: x.cast("string")), ",").alias("ids")))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch.column(name).to_pylist() for name in (*NODE, "ids")), strict=True):
                if key != node:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = key, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done, strict=True)], names=[*NODE, "ends_sha256"])
        if node:
            yield pa.RecordBatch.from_pydict(dict(zip([*NODE, "ends_sha256"], [[x] for x in (*node, state.hexdigest())], strict=True)))

    return cells.repartition(*NODE).sortWithinPartitions(*NODE, "cell").mapInArrow(digests, "depth long, a long, b long, ends_sha256 string")


def conversation_trie(conversations: DataFrame, base: Column, n_head: Column) -> DataFrame:
    """Nodes of the prefix trie of conversations that continue the start of others.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``.  ``base`` and
    ``n_head`` are expressions over ``conv_id``: each conversation is read as the first
    ``n_head`` (0 to 8) turns of the conversation ``base``, then its own turns after its
    first ``n_head``.  Fewer turns are taken if there are fewer, and none from a
    conversation that doesn't exist.  With ``n_head`` 0 conversations are read as they are.

    Returns one row per distinct sequence of first turns (role and text), the empty one
    included: ``conv_id`` (the smallest conversation that starts so), ``depth`` (turns),
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes at or
    below it), ``saved_tokens`` (UTF-8 bytes of text that sharing saves at or below it) and
    ``ends_sha256`` (digest of the ids of the conversations that end there).

    Turns without a number come first; turns that share a number are ordered by role,
    then text.  Null roles and texts count as empty, rows without a conversation are left
    out, repeated rows are turns of their own, and an empty table gives no nodes.
    """
    members = _members(_turns(conversations), base, n_head)
    nodes = cut_lineage(members.groupBy(NODE).agg(
        F.min("conv_id").alias("owner"), F.count("*").alias("n_convs"), F.count_if(F.col("depth") == F.col("length")).alias("n_ends"),
        F.min("saved_before").alias("saved_before")))
    owners = nodes.groupBy("owner").agg(
        F.min("depth").alias("top"), F.min("saved_before").alias("shared"), F.count_if(F.col("n_convs") == F.col("n_ends")).alias("leaves"))

    # A conversation shares what comes before the first prefix of its own, or everything if it owns none.
    joined = members.join(owners, F.col("conv_id") == F.col("owner"), "left")
    shared = F.coalesce("shared", "total") - F.col("saved_before")
    same = (F.min("ref") == F.max("ref")) & (F.min("parent_a") == F.max("parent_a")) & (F.min("parent_b") == F.max("parent_b"))
    trie = joined.groupBy(NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        F.count_if((F.col("top") <= F.col("depth") + 1) & (F.col("depth") < F.col("length"))).alias("n_children"),
        F.coalesce(F.sum("leaves"), F.lit(0)).alias("n_leaves"), F.sum(F.greatest(shared, F.lit(0))).alias("saved_tokens"),
        F.min("parent_a").alias("parent_a"), F.min("parent_b").alias("parent_b"), same.alias("same"))
    checked = F.when(F.col("same"), F.col("conv_id")).otherwise(F.raise_error(F.lit("two different turns share a fingerprint")).cast("long"))

    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("owner").alias("parent_conv_id"))
    return (trie.join(parents, ["depth", "parent_a", "parent_b"], "left").join(_end_digests(members), NODE, "left")
            .select(checked.alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(_NO_ENDS)).alias("ends_sha256")))
