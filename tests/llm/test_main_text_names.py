"""Main text of pages whose elements have no telling names.  All pages are made up for the tests."""

import random

import pytest

from cardsentry.llm import main_text


def sentence(rng, words):
    return " ".join("".join(rng.choices(["ta", "ri", "no", "lu", "sho"], k=rng.randint(1, 4))) for _ in range(words)).capitalize() + "."


def page(seed, opening="<article>", closing="</article>", paragraph="p"):
    rng = random.Random(seed)
    texts = [sentence(rng, 5), *[sentence(rng, rng.randint(12, 60)) for _ in range(rng.randint(2, 6))]]
    links = "".join(f'<li><a href="/{i}">{sentence(rng, 1)}</a></li>' for i in range(5))
    body = f"<h1>{texts[0]}</h1>" + "".join(f"<{paragraph}>{text}</{paragraph}>" for text in texts[1:])
    return f"<html><body><nav><ul>{links}</ul></nav>{opening}{body}{closing}<footer>&copy; {sentence(rng, 2)}</footer></body></html>", " ".join(texts)


@pytest.fixture(scope="module")
def labeller(spark):
    return main_text.fit_labeller(spark.createDataFrame([(i, page(i)[0]) for i in range(300)], "page_id long, html string"))


@pytest.mark.parametrize("form", [("<div>", "</div>"), ("<table><tr><td>", "</td></tr></table>"), ('<div class="c2">', "</div>"), ('<div id="q"><section>', "</section></div>", "div")])
def test_whole_main_text_without_telling_names(labeller, form):
    pages = [page(1000 + i, *form) for i in range(100)]
    blocks = [main_text.page_blocks(html) for html, _ in pages]
    kept = labeller.keeps([main_text.block_features(own) for own in blocks])
    found = [" ".join(text for (_, text, _), keep in zip(own, keeps, strict=True) if keep) for own, keeps in zip(blocks, kept, strict=True)]
    assert sum(text == expected for text, (_, expected) in zip(found, pages, strict=True)) >= 95
