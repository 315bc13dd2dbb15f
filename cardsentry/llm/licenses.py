"""License notices in documents, found by an exact set-similarity join.

Texts are read in overlapping blocks of words, so line breaks don't matter.  The
distinct words of blocks and templates are put in one order, rarest in the corpus
first.  A block that holds enough of a template must then hold one of the template's
few rarest words, near enough to the front of both, so only blocks that do are joined
to templates and compared word by word.
"""

from __future__ import annotations

import re
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.frames import cut_lineage

#: Short names of licenses by the phrases that name them.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Usual notices of public licenses and their short names.
TEMPLATES = {
    "Licensed under the Apache License, Version 2.0": "apache",
    "Released under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files": "mit",
    "Licensed under the GNU General Public License": "gpl",
    "redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation": "gpl",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "This is free and unencumbered software released into the public domain": "unlicense",
    "Licensed under CC BY-NC": "cc-by-nc",
    "Licensed under CC BY-SA": "cc-by-sa",
    "Licensed under CC BY-ND": "cc-by-nd",
    "This work is licensed under a Creative Commons Attribution International License": "cc-by",
}

#: Share of a template's distinct words that a block must hold.
CONTAINMENT = 0.9
#: Notices of up to so many words are sought in blocks of twice as many, each half over the next; so they are whole in one.
STEPS = (8, 32)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_array(text: Column) -> Column:
    """Words of a text: ASCII letters, in lower case, digits and everything beyond ASCII."""
    return F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(r"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)"), F.lit(1))


def _places(words: Column, phrase: str) -> Column:
    """Places where a phrase starts, in words from 0."""
    first, *rest = phrase.split(" ")

    def start(word: Column, i: Column) -> Column:
        found = word == first
        for k, other in enumerate(rest, 1):
            found &= F.coalesce(F.get(words, i + k) == other, F.lit(False))
        return F.when(found, i)

    return F.filter(F.transform(words, start), lambda i: i.isNotNull())


def _words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def _literals(words: list[str]) -> Column:
    return F.array(*[F.lit(word) for word in words])


def scan_licenses(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", templates: dict[str, str] | None = None) -> DataFrame:
    """Licenses that documents name or quote.

    ``templates`` maps notices (of up to 32 words) to the labels they stand for.  Returns
    one row per input row: ``doc_id``, ``n_words``, ``n_base`` (places where a phrase of
    ``PHRASES`` stands), ``first_word`` and ``last_word`` (the first and last of these places,
    else null), ``base_labels``, ``labels`` (those of notices too), both sorted and joined by
    commas, and ``score``: 1 with a phrase, else the largest share of a notice found, 0
    without one.  A notice counts if some block of the text holds at least nine tenths of its
    distinct words.  Null texts count as empty, and rows that repeat an id are judged apart.
    """
    notices = [(label, _words(text)) for text, label in (TEMPLATES if templates is None else templates).items()]
    known = sorted({word for _, words in notices for word in words})
    texts = documents.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    words = texts.select("doc_id", F.xxhash64("text").alias("text_key"), word_array(F.col("text")).alias("words"))

    counted = words.select(F.explode(F.array_intersect("words", _literals(known))).alias("word")).groupBy("word").count()
    frequency = {row.word: row["count"] for row in counted.collect()}  # at most the words of the notices
    order = sorted(known, key=lambda word: (frequency.get(word, 0), word))
    prefixes = []
    for label, own in notices:
        step = next(step for step in STEPS if len(own) <= step)
        ranked = sorted(set(own), key=order.index)
        need = ceil(CONTAINMENT * len(ranked) - 1e-9)
        prefixes += [(word, step, place, label, need, ranked) for place, word in enumerate(ranked[:len(ranked) - need + 1])]

    # Only texts that hold one of the rarest words are cut into blocks.
    rare = _literals(sorted({word for word, *_ in prefixes}))

    def blocks(step: int) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(step))
        block = lambda start: F.struct(F.lit(step).alias("step"), F.array_intersect(_literals(order), F.slice("words", start + 1, 2 * step)).alias("held"))
        return F.filter(F.transform(starts, block), lambda block: F.arrays_overlap(block["held"], rare))

    likely = F.array_distinct(F.when(F.arrays_overlap("words", rare), F.concat(*map(blocks, STEPS))))
    named = F.arrays_overlap("words", _literals(sorted({phrase.split(" ")[-1] for phrase in PHRASES})))
    places = [F.when(named, _places(F.col("words"), phrase)).alias(f"places_{i}") for i, phrase in enumerate(PHRASES)]
    scanned = cut_lineage(words.select("doc_id", "text_key", F.size("words").cast("long").alias("n_words"), likely.alias("blocks"), *places))

    heads = documents.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(*[F.lit(value).alias(name) for name, value in zip(("word", "step", "template_place", "label", "need"), head, strict=True)], _literals(own).alias("template"))
        for *head, own in prefixes])))
    held = scanned.select("doc_id", "text_key", F.inline("blocks"))
    pairs = (held.select("*", F.posexplode("held").alias("place", "word")).join(F.broadcast(heads), ["word", "step"])
             .where(F.least(F.size("held") - F.col("place"), F.size("template") - F.col("template_place")) >= F.col("need")))
    overlap = F.size(F.array_intersect("held", "template"))
    found = (pairs.withColumn("overlap", overlap).where("overlap >= need").groupBy("doc_id", "text_key")
             .agg(F.collect_set("label").alias("found"), F.max(F.col("overlap") / F.size("template")).alias("share"))
             .withColumnRenamed("doc_id", "found_id").withColumnRenamed("text_key", "found_key"))

    joined = scanned.join(found, F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_key") == F.col("found_key")), "left")
    lists = [F.coalesce(f"places_{i}", F.array().cast("array<int>")) for i in range(len(PHRASES))]
    every = F.flatten(F.array(*lists))
    base = F.filter(F.array(*[F.when(F.size(own) > 0, F.lit(label)) for own, label in zip(lists, PHRASES.values(), strict=True)]), lambda x: x.isNotNull())
    labels = F.array_union(base, F.coalesce("found", F.array().cast("array<string>")))
    return joined.select(
        "doc_id", "n_words", F.size(every).cast("long").alias("n_base"),
        F.array_min(every).cast("long").alias("first_word"), F.array_max(every).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"), F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.when(F.size(every) > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))
