"""Spelling variants against a comparison of all words.  All words are made up for the tests."""

import collections
import random
import re

import pytest

from cardsentry.llm import spelling


def fold(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def one_letter_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def all_pairs(texts):
    n = collections.Counter(word for text in texts for word in re.findall("[a-zÀ-ÿ]+", fold(text)))
    n = {word: count for word, count in n.items() if len(word) >= 6 and count >= 5}
    near = {word: [other for other in n if one_letter_apart(word, other)] for word in n}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-n[other], other), default=None)
        form[word] = best if best and n[best] >= 5 * n[word] else None
    rows = []
    for word in n:
        root = word
        while form[root]:
            root = form[root]
        rows.append((word, form[word], root, n[word], len(near[word]), n.get(form[word])))
    return sorted(rows)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    words = ["".join(rng.choices("abé", k=rng.randint(5, 9))) for _ in range(400)]
    rows = [" ".join(rng.choices(words, weights=[1 / (1 + i) for i in range(400)], k=300)) for _ in range(40)]
    # A chain of ever rarer spellings, ties, a word longer than all shards, and texts without words.
    rows += ["kettle " * 625, "kettles " * 125, "kettlesz " * 25, "kettleszz " * 5, "Planet PLANET planet planet planet plenet " * 5, "plÀnet " * 25]
    return [*rows, ("y" * 900 + " ") * 5 + ("y" * 901 + " ") * 25, "", None, "1234567 " * 9, "short " * 9]


def found(spark, texts):
    frame = spark.createDataFrame([(text, "x", 1) for text in texts], "text string, word string, n int")
    return sorted(tuple(row) for row in spelling.spelling_variants(frame).collect())


def test_variants_match_all_pairs(spark, texts):
    assert found(spark, texts) == all_pairs(texts)


def test_several_passes_give_the_same_variants(spark, texts, monkeypatch):
    monkeypatch.setattr(spelling, "PASS_WORDS", 100)
    monkeypatch.setattr(spelling, "PROBE_LETTERS", 50)
    assert found(spark, texts) == all_pairs(texts)


def test_full_filters_only_let_more_through(spark, texts, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 1000)
    assert found(spark, texts) == all_pairs(texts)


def test_no_words(spark):
    assert found(spark, []) == found(spark, [None, "", "few words"]) == []
