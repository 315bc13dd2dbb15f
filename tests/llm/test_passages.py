"""Shared passages against a comparison of all word runs.  All texts are made up for the tests."""

import random
import re

from cardsentry.llm import passages

SCHEMA = "doc_id long, text string, spans string, word string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(["ta", "Ri", "no", "é", "lu", "sho"], k=rng.randint(1, 4))) for _ in range(words))


def frame(spark, texts):
    return spark.createDataFrame([(key, text, "x", "y") for key, text in texts], SCHEMA).repartition(4)


def test_every_planted_passage_is_found_with_its_ends(spark):
    texts, planted = [], {}
    for i in range(600):
        passage = prose(10_000 + i, 51) if i % 3 else " ".join(random.Random(i).choices("abcdefgh", k=51))
        for copy in range(2):
            before = "x " + prose(3 * i + copy + 50_000, i % 40) + f" q{copy}"
            after = f" z{copy} " + prose(3 * i + copy + 90_000, i % 23)
            texts.append((2 * i + copy, f"{before}  {passage}{after}"))
            planted[2 * i + copy] = len(before) + 2, len(before) + 2 + len(passage)
    found = passages.shared_passages(frame(spark, texts)).collect()
    assert sorted((row.doc_id, row.first_doc_id, row.begin, row.end, row.n_words) for row in found) == [
        (2 * i + 1, 2 * i, *planted[2 * i + 1], 51) for i in range(600)]


def test_covered_words_match_all_runs_of_fifty(spark):
    rng = random.Random(3)
    parts, short = [prose(i, rng.randint(50, 90)) for i in range(25)], [prose(100 + i, rng.randint(26, 49)) for i in range(9)]
    texts = [(i, "\n".join(rng.sample(parts, rng.randint(0, 6)) if i % 2 else rng.sample(short, 2))) for i in range(60)] + [(60, None), (61, ""), (None, parts[0] * 3), (4, prose(77, 60))]
    fold = lambda text: re.findall(r"\S+", (text or "").lower())
    held, covered = {}, {}
    for key, text in texts:
        for at in range(len(fold(text)) - 49):
            held.setdefault(tuple(fold(text)[at:at + 50]), []).append((key, text))
    for key, text in texts:
        if key is not None and text:
            words, marked = list(re.finditer(r"\S+", text)), set()
            for at in range(len(words) - 49):
                if any(other is not None and (other, string) != (key, text) and other < key for other, string in held[tuple(fold(text)[at:at + 50])]):
                    marked |= {word.start() for word in words[at:at + 50]}
            covered[key, text] = marked
    found = {key: set() for key in covered}
    for row in passages.shared_passages(frame(spark, texts)).collect():
        for key, text in covered:
            if key == row.doc_id and (key != 4 or len(text) >= row.end):
                found[key, text] |= {word.start() for word in re.finditer(r"\S+", text) if row.begin <= word.start() < row.end}
    assert found == covered


def test_passages_are_cut_out_of_all_but_the_first(spark):
    shared = prose(5, 70)
    texts = [(1, f"one {shared} end"), (2, f"two {shared} more"), (3, f"{shared} {shared}"), (4, None), (6, "again and " * 300), (7, "again and " * 300), (None, shared), (5, prose(9, 60))]
    left = {(row.doc_id, row.text) for row in passages.without_shared_passages(frame(spark, texts)).collect()}
    assert left == {(1, texts[0][1]), (2, "two  more"), (3, " " + shared), (4, None), (6, "again and " * 300), (7, " "), (None, shared), (5, prose(9, 60))}
    assert passages.shared_passages(frame(spark, [])).count() == 0
