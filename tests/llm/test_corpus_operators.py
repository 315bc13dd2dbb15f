"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts are made up for the tests.
"""

import collections
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken

from cardsentry.llm import (byte_bpe, fingerprints, frames, main_text, near_dups, personal_data, quality_model,
                            quality_rules, source_mix)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, component_id string, node long"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(["ta", "Ri", "no", "é", "lu", "sho"], k=rng.randint(1, 4))) for _ in range(words))


def odd_rows():
    """Nulls in every column, empty, one-word and long texts, repeats, and near copies."""
    base = prose(1, 200).split(" ")
    near = [" ".join(base[:k] + ["changed"] + base[k + 1:]) for k in (5, 60, 61, 150)]
    texts = ["", None, " \n\t ", "one", "One", "a b c d", prose(2, 3000), re.sub("[a-z]+", lambda m: m[0].upper(), prose(2, 3000)), " ".join(base), *near, "日本 語\n\n日本 語 \U0001f642",
             "word " * 60, prose(3, 80) + "\n" + prose(3, 80), prose(4, 70), prose(4, 70) + " and some more"]
    rows = [(i, text, None if i % 5 == 0 else "en", None if i % 7 == 0 else "s", "x", 1) for i, text in enumerate(texts)]
    return [*rows, rows[8], (8, prose(5, 90), "en", "s", None, None), (None, prose(4, 70), None, None, None, None)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(6, 1, 0), (14, 0, None), (None, 1, 0), (9, None, 0), (9, 1, 0)], "doc_id long, quality int, toxic int")


def fold(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_near_duplicates_match_all_pairs(documents):
    rows = documents.select("doc_id", "text").collect()
    sets = []
    for row in rows:
        words = WORD.findall(fold(row.text))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    lowest = {g: min((rows[i].doc_id for i in range(len(rows)) if group[i] == g and rows[i].doc_id is not None), default=None) for g in group}
    expected = sorted(((row.doc_id, len(s), lowest[g] if row.doc_id is not None else None) for row, s, g in zip(rows, sets, group, strict=True)), key=str)
    found = near_dups.near_duplicates(documents).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found), key=str) == expected
    # Every group keeps one row, which has its lowest id; texts without words and rows without an id all stay.
    kept = [(r.doc_id, r.text) for r in near_dups.without_near_duplicates(documents).collect()]
    group_of = {(row.doc_id, row.text): g for row, g in zip(rows, group, strict=True)}
    worded = [(group_of[key], key[0]) for key in kept if key[0] is not None and WORD.search(key[1] or "")]
    assert sorted(worded) == sorted((g, i) for g, i in lowest.items() if i is not None and sets[g])
    assert len(kept) - len(worded) == sum(row.doc_id is None or not s for row, s in zip(rows, sets, strict=True))


def test_texts_that_share_an_id_are_judged_apart(spark):
    texts = [(1, prose(1, 50)), (2, prose(1, 50)), (2, prose(2, 50)), (2, prose(2, 50)), (3, prose(3, 50)), (3, prose(4, 50)), (4, ""), (4, None)]
    frame = spark.createDataFrame([(*row, None, None, None, None) for row in texts], SCHEMA)
    kept = [(r.doc_id, r.text) for r in near_dups.without_near_duplicates(frame).collect()]
    assert sorted(kept, key=str) == sorted([texts[0], texts[2], *texts[4:]], key=str)


def test_large_families_are_compared_in_parts(spark, monkeypatch):
    rows = [(i, " ".join(prose(1, 200).split(" ")[i % 7:]) + f" {prose(100 + i, 4)}", None, None, None, None) for i in range(30)]
    frame = spark.createDataFrame(rows, SCHEMA)
    whole = near_dups.near_duplicates(frame).collect()
    monkeypatch.setattr(near_dups, "PART_SHINGLES", 800)
    assert sorted(near_dups.near_duplicates(frame).collect()) == sorted(whole)


def test_token_ids_match_the_library(documents):
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    library = tiktoken.Encoding("whole", pat_str=pattern, mergeable_ranks=byte_bpe.load_ranks(path), special_tokens={})
    rng = random.Random(4)
    bits = ["'s", "'re", "'", "s", " ", "  ", "\n", "é", "1", "²", "!", "ll", "\t", "日", "\U0001f642", "\x1c", "\x85"]
    rows = [(i, "".join(rng.choices(bits, k=rng.randint(0, 12))), None, None, None, None) for i in range(3000)]
    frame = documents.union(documents.sparkSession.createDataFrame(rows, SCHEMA))
    for row in byte_bpe.encode_texts(frame.withColumn("whole", frame.text)).collect():
        assert row.ids == library.encode_ordinary(row.whole or "")
    for row in byte_bpe.decode_ids(byte_bpe.encode_texts(frame.withColumn("whole", frame.text))).collect():
        assert row.text == (row.whole or "")
    digests = {r.decoded_sha256 for r in byte_bpe.token_digests(documents).collect()}
    assert digests == {hashlib.sha256((r.text or "").encode()).hexdigest() for r in documents.collect()}


def test_quality_rules_count_like_brute_force(documents, labels):
    def counts(text):
        text = text or ""
        words = WORD.findall(text)
        runs = collections.Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {i + k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)

    found = quality_rules.apply_quality_rules(documents, labels).collect()
    expected = sorted((str(r.doc_id), *counts(r.text)) for r in documents.collect())
    assert sorted((str(r.doc_id), r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found) == expected
    assert all(not r.kept for r in found if r.base_failed)


def test_certified_cutoffs_hold_their_bound():
    # The exact chance of so few rejections at the allowed share, by plain summing.
    for good, rejected in ((300, 0), (400, 0), (1000, 3), (1000, 9), (5000, 40)):
        tail = sum(math.comb(good, k) * 0.0125 ** k * 0.9875 ** (good - k) for k in range(rejected + 1)) if good <= 1000 else None
        if tail is not None:
            assert quality_rules.is_certified(rejected, good, 0.0125, 0.0125) == (tail <= 0.0125)


def test_quality_model_on_held_out_texts(spark):
    rows = [(i, prose(i, 150) if i % 2 else " ".join(w + "###" for w in prose(i, 150).split()), None, None, None, None) for i in range(240)]
    frame = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, i % 2) for i in range(240)], "doc_id long, quality int")
    held = [r for r in quality_model.quality_scores(frame, labels).collect() if r.held_out]
    assert len(held) > 50 and sum(r.predicted == r.doc_id % 2 for r in held) > 0.95 * len(held)


def test_attention_gradients():
    rng = np.random.default_rng(0)
    model, x, bounds, y = quality_model.AttentionModel(), rng.normal(size=(6, quality_model.FEATURES)), np.array([0, 1, 4, 6]), np.array([1.0, 0, 1])
    loss = lambda: -np.mean(np.log(np.where(y == 1, p := model.forward(x, bounds)["p"], 1 - p)))
    for name, gradient in model.gradients(x, bounds, y).items():
        flat = model.weights[name].reshape(-1)
        flat[0] += 1e-5
        up = loss()
        flat[0] -= 2e-5
        assert gradient.reshape(-1)[0] == pytest.approx((up - loss()) / 2e-5, abs=1e-6)
        flat[0] += 1e-5


def test_personal_data_patterns_match_plain_expressions():
    digits = lambda text: re.sub(r"\D", "", text)
    rules = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda t: 13 <= len(digits(t)) <= 19 and personal_data.passes_luhn(digits(t))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= len(digits(t)) <= 15)]
    assert personal_data.passes_luhn("4111111111111111") and not personal_data.passes_luhn("4111111111111112")
    rng = random.Random(3)
    bits = ["@", ".", "a", "b-", "1", "12", "255", "+", "4111111111111111", " ", "-", "1.2.3.4", "_", "é", "a@b.c", "(", "\n", "+1 202 555 0100"]
    for _ in range(20000):
        text = "".join(rng.choices(bits, k=rng.randint(1, 14)))
        assert personal_data.pattern_spans(text) == [(k, *m.span()) for k, (rule, holds) in enumerate(rules) for m in re.finditer(rule, text) if holds(m[0])]


def name(seed: int) -> str:
    rng = random.Random(seed)
    return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 8))) + f".{seed % 100}"


def test_tagger_finds_other_spellings(spark):
    rows = [(i, f"{prose(i, 8)} {name(i)}@mail{i % 9}.example.com {prose(i + 1, 9)} +1 (202) 555-01{i % 90 + 10} {prose(i, 5)} in {1900 + i % 99} {prose(i, 6)}",
             None, None, None, None) for i in range(700)]
    frame = spark.createDataFrame([*rows, (None, None, None, None, None, None)], SCHEMA)
    tagger = personal_data.fit_tagger(frame)
    # Addresses that no pattern knows, in texts that the tagger hasn't seen.
    hidden = [f"{name(5000 + i)} [at] mail{i % 7} [dot] example [dot] com" for i in range(100)]
    texts = [f"{prose(900 + i, 8)} {address} {prose(1200 + i, 8)}" for i, address in enumerate(hidden)]
    found = [[text[a:b] for kind, a, b in spans if kind == 0] for text, spans in zip(texts, tagger.spans(texts), strict=True)]
    assert sum(own == [address] for own, address in zip(found, hidden, strict=True)) >= 80
    masked = [r.text for r in personal_data.mask_personal_data(frame).collect()]
    assert masked.count(None) == 1 and all("<EMAIL>" in t and "<PHONE>" in t and "@" not in t for t in masked if t)


def test_addresses_without_digits_are_found_and_masked(spark):
    plain = [f"{prose(i, 8)} {name(i)}@mail{i % 9}.example.com {prose(i + 1, 9)}" for i in range(700)]
    # Addresses made up for the test, far from any digit or at sign.
    people = [name(7000 + i).split(".")[0] for i in range(100)]
    hidden = [f"{person} [at] mail [dot] example [dot] com" for person in people]
    texts = plain + [f"{prose(i, 30)} {address} {prose(i + 1, 30)}" for i, address in enumerate(hidden)]
    frame = spark.createDataFrame([(i, text, None, None, None, None) for i, text in enumerate(texts)], SCHEMA)
    spans = {r.doc_id: r.spans for r in personal_data.find_personal_data(frame).collect()}
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(frame).collect()}
    starts = {i: texts[i].index(address) for i, address in enumerate(hidden, len(plain))}
    assert sum(spans[i] == f"email:{at}:{at + len(hidden[i - len(plain)])}" for i, at in starts.items()) >= 80
    assert sum(masked[i] == texts[i].replace(hidden[i - len(plain)], "<EMAIL>") for i in starts) >= 80


def test_stretches_hold_whole_addresses():
    long = f"{'a' * 60} [at] research [dot] {'b' * 50} [dot] example [dot] com"
    text = f"{prose(1, 40)} {long} {prose(2, 40)}"
    (low, high), = personal_data.stretches(text)
    assert long in text[low:high] and len(text) > high - low
    assert personal_data.stretches("we met at the station " * 9) == []
    # An address made up for the test.
    capitals = "ann [AT] mail [DOT] example [DOT] com"
    text = f"{prose(1, 40)} {capitals} {prose(2, 40)}"
    (low, high), = personal_data.stretches(text)
    assert capitals in text[low:high]


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href="/">Home</a></li></ul></nav><article><h1>Title {n} &amp; more</h1>
<p>First <i>par</i>agraph   {n}.<p>Second &lt;one&gt;.</p><script>var t="</p>";</script></article><!-- x --><footer>&copy; us</footer></body></html>"""


def test_main_text(spark):
    rows = [(i, f"u{i}", PAGE.replace("{n}", str(i)), "x") for i in range(60)] + [(60, None, None, "x"), (61, "u", "", "x"), (None, "u", "<p", "x")]
    found = {r.page_id: r for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert len(found) == len(rows)
    assert all(found[i].text == f"Title {i} & more First paragraph {i}. Second <one>." for i in range(60))
    assert found[60].n_chars == found[61].n_chars == 0


def test_pages_without_closing_tags_keep_their_blocks():
    texts = lambda page: [text for _, text, _ in main_text.page_blocks(page)]
    whole = main_text.page_blocks("<html><head><meta charset=x><title>T</title></head><body><p>One</p><p>Two</p></body></html>")
    assert [text for _, text, _ in whole] == ["One", "Two"]
    assert main_text.page_blocks("<html><head><meta charset=x><title>T</title><body><p>One</p><p>Two</p></body></html>") == whole
    assert texts("<head><title>T</title><p>One") == ["One"]
    assert texts("<p>One</p><svg viewBox='0 0 1 1' class=\"a>b\"/><p>Two</p><svg><text>x</text></svg><svg/><p>Three") == ["One", "Two", "Three"]
    assert texts("<header>One</header><svg-icon></svg-icon><p>Two") == ["One", "Two"]


def test_main_text_learns_from_whole_pages(spark, monkeypatch):
    page = "<article>" + "<p>word</p>" * 300 + "</article><footer>us</footer>"
    learned = []
    monkeypatch.setattr(main_text.BlockLabeller, "fit", lambda self, pages, labels, seed=0: learned.extend(labels))
    main_text.fit_labeller(spark.createDataFrame([(1, page)], "page_id long, html string"))
    assert len(learned[0]) == 301 and not learned[0][-1]


def test_mix_reaches_its_targets(spark):
    rows = [(i, "x" * (40 + i % 50), "en" if i % 3 else "fr", "big" if i % 5 else "small", None, None) for i in range(3000)]
    mixed = source_mix.mix_probabilities(spark.createDataFrame(rows, SCHEMA),
                                         {"source": spark.createDataFrame([("big", 0.6), ("small", 0.4)], "value string, share double")}).toPandas()
    weight = mixed.n_tokens * mixed.probability
    assert weight[mixed.source == "small"].sum() / weight.sum() == pytest.approx(0.4, abs=1e-6)
    assert mixed.sampled.sum() == pytest.approx(mixed.probability.sum(), rel=0.1)


def test_mix_with_texts_that_weigh_nothing(spark):
    empty = [(i, None, "xx", "none", None, None) for i in range(5)]
    full = [(10 + i, prose(i, 30), "en", "s", None, None) for i in range(20)]
    assert {r.probability for r in source_mix.mix_probabilities(spark.createDataFrame(empty, SCHEMA)).collect()} == {0.0}
    mixed = source_mix.mix_probabilities(spark.createDataFrame(empty + full, SCHEMA)).collect()
    assert {r.probability for r in mixed if r.doc_id >= 10} == {1.0}


def test_fingerprints(documents):
    found = fingerprints.fingerprint_edits(documents).collect()
    rows = sorted(((r.doc_id, r.text or "") for r in documents.collect() if r.doc_id is not None))
    edits = collections.defaultdict(set)
    for i, (key, text) in enumerate(rows):
        after, half = rows[(i + 1) % len(rows)][1], len(text) // 2
        edits[key].add(hashlib.sha256((text[:len(text) - half] + after[:half]).encode()).hexdigest())
    assert all(r.edited_sha256 in edits[r.doc_id] and 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in found if r.doc_id is not None)
    assert len({r.fingerprint for r in found}) == len({r.text or "" for r in documents.collect()})


def test_fingerprints_add_up(spark):
    from pyspark.sql import functions as F

    a, b = prose(1, 30) + ". " + prose(2, 9), prose(3, 40)
    row = spark.createDataFrame([(a, b, f"{b}\n{a}")], "a string, b string, both string").select(
        *[fingerprints.fingerprint_vector(F.col(c)).alias(c) for c in ("a", "b", "both")])
    whole = row.select("both", "a", fingerprints.combine(F.col("a"), F.col("b")).alias("sum"), fingerprints.combine(F.col("both"), F.col("b"), -1).alias("rest")).first()
    assert whole["sum"] == whole["both"] and whole["rest"] == whole["a"]


def test_sample_is_the_lowest_hashes(spark):
    from pyspark.sql import functions as F

    ids = spark.range(20_000).select(F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(7).alias("doc_id")).union(spark.sql("select null"))
    for size in (50, 15_000, 30_000):
        expected = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size).collect()
        assert frames.lowest_hashed(ids, "doc_id", size).collect() == expected


def test_pipeline(spark, tmp_path):
    import corpus_pipeline

    spark.createDataFrame(odd_rows(), SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(18)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert {"doc_id", "lang", "source", "ids", "n_tokens"} <= set(result.columns)
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality", "near_duplicates", "personal_data", "source_mix", "tokens"]
