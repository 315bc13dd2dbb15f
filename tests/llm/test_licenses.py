"""License scans against plain comparisons of every block.  All texts are made up for the tests."""

import random
import re

from cardsentry.llm import licenses

SCHEMA = "doc_id long, text string, labels string, word string"


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain_scan(text, templates=licenses.TEMPLATES):
    words, places, named = words_of(text), [], set()
    for phrase, label in licenses.PHRASES.items():
        own = [i for i in range(len(words)) if words[i:i + phrase.count(" ") + 1] == phrase.split(" ")]
        places += own
        named |= {label} if own else set()
    labels, best = set(named), 1.0 if places else 0.0
    for notice, label in templates.items():
        own = words_of(notice)
        step = 8 if len(own) <= 8 else 32
        for start in range(0, len(words), step):
            share = len(set(own) & set(words[start:start + 2 * step])) / len(set(own))
            if share >= 0.9:
                labels.add(label)
                best = max(best, share)
    return (len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(named)), ",".join(sorted(labels)), best)


def texts():
    rng = random.Random(2)
    notices = [*licenses.TEMPLATES, *licenses.PHRASES, "GNU general public licenses", "mit; License", "Licensed under CC", "mit license MIT license"]
    vocabulary = sorted({word for notice in licenses.TEMPLATES for word in words_of(notice)}) + ["é1", "日本", "other"] * 20
    found = []
    for i in range(300):
        notice = rng.choice(notices)
        if i % 3 == 0:  # wrapped lines, a few words changed or lost
            notice = "\n * ".join(word for word in notice.split(" ") if rng.random() > 0.06)
        found.append(" ".join(rng.choices(vocabulary, k=rng.randint(0, 90))) + " " + notice.upper() * (i % 5 > 0) + ". " + " ".join(rng.choices(vocabulary, k=rng.randint(0, 90))))
    return [*found, None, "", " \n", "mit", "license", "x " * 30_000 + "Released under the MIT License"]


def scanned(spark, rows, **options):
    frame = spark.createDataFrame([(key, text, "x", "y") for key, text in rows], SCHEMA).repartition(4)
    return sorted((tuple(row) for row in licenses.scan_licenses(frame, **options).collect()), key=str)


def test_scan_matches_plain_comparison(spark):
    rows = [*enumerate(texts()), (1, texts()[1]), (2, "Released under the MIT License"), (None, "apache license"), (None, "none")]
    assert scanned(spark, rows) == sorted(((key, *plain_scan(text)) for key, text in rows), key=str)


def test_own_templates(spark):
    own = {"you may read this aloud in any room": "aloud"}
    rows = [(1, "so you may read this,\naloud, in any room"), (2, "you may not read this in any room"), (3, None)]
    assert scanned(spark, rows, templates=own) == sorted(((key, *plain_scan(text, own)) for key, text in rows), key=str)


def test_no_documents(spark):
    assert scanned(spark, []) == []
