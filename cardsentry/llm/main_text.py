"""Main text of web pages, by a recurrent network that labels blocks.

A page is cut into leaf blocks: stretches of text without a block-level tag
inside.  Each block is described by its tag path (tags, classes, ids and roles of
all open elements) and its words, both hashed into short vectors.  A bidirectional
LSTM reads all blocks of the page in order, so that each block is judged in the
context of the whole page, and keeps or drops it.

The network learns from a bounded sample of the pages themselves.  Elements whose
names say what they hold teach it.  Since real pages name things in many ways, the
sample is varied: article elements are renamed and more blocks of the common
kinds of boilerplate are put in.  In further copies the names are hidden and tags are
plain, so that words, links, lengths and the order of blocks must tell.
"""

from __future__ import annotations

import html
import re
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardsentry.llm.frames import lowest_hashed, with_text_columns
from cardsentry.llm.quality_model import Adam
from cardsentry.llm.recurrent import BiLstm, padded
from cardsentry.llm.textarrays import Block, text_blocks, words

#: Pages that the network learns from at most.
TRAINING_PAGES = 400
PATH_SIZE, WORD_SIZE = 192, 16
FEATURES = PATH_SIZE + WORD_SIZE + 2
HIDDEN, EPOCHS, BATCH, RATE = 24, 12, 16, 0.01
#: Blocks that the network reads at once, unless a single page has more.
BATCH_BLOCKS = 20_000

INLINE = frozenset("a abbr b bdi bdo big cite code data dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CLOSES_SAME = frozenset("p li dt dd tr td th option".split())

#: The tags of a head may be left out, so what belongs in one is removed piece by piece.
_UNSEEN = re.compile(r"<!--.*?(?:-->|\Z)|</?head(?=[\s/>])[^>]*>|<svg(?=[\s/>])(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+(?<=/)>"
                     r"|<(script|style|noscript|template|title|svg|iframe)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)", re.I | re.S)
_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?][^>]*>")
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))", re.I)
_WHITE = re.compile(r"\s+")

#: Parts of element names that mark what isn't main text.
BOILERPLATE = frozenset("""nav navigation menu navbar breadcrumb breadcrumbs header masthead footer aside sidebar ad ads advert advertisement promo
sponsor sponsored cookie cookies consent notice alert banner popup modal comment comments reply replies discussion respond form search login
signup subscribe newsletter button select textarea label share social related recommended widget copyright pagination toolbar""".split())
CONTENT = frozenset("article main content post entry story".split())

_KEPT_NAMES = ("article", "main", "div class=content", "div id=main-content", "div class=post-body", "section class=entry-content", "div class=story", "div class=article-text")
_ADDED_NAMES = (
    "aside", "aside class=sidebar", "div class=sidebar", "div id=sidebar", "section class=comments", "div id=comments", "div class=comment", "ul class=comment-list",
    "form", "form class=search", "div class=newsletter", "div class=cookie-notice", "div class=notice", "div class=cookie-banner", "div role=alert", "div class=consent", "div class=popup",
    "header", "div class=header", "header class=site-header", "div id=menu", "nav", "ul class=menu", "div class=nav", "div role=navigation", "div class=breadcrumbs",
    "footer", "div class=footer", "div class=advert", "div class=advertisement", "div class=ads", "div class=ad", "div class=promo", "div class=sponsored", "div class=related", "div class=share", "div class=widget")


def page_blocks(page: str) -> list[tuple[tuple[str, ...], str, float]]:
    """Leaf blocks in page order: tag path, text with references decoded, and the share of it inside links."""
    page = _UNSEEN.sub(" ", page)
    path: list[tuple[str, str]] = []
    out, parts, linked, at, links = [], [], 0, 0, 0

    def flush() -> None:
        nonlocal parts, linked
        text = _WHITE.sub(" ", html.unescape("".join(parts))).strip()
        if text:
            out.append((tuple(name for _, name in path), text, min(1.0, linked / len(text))))
        parts, linked = [], 0

    for found in _TAG.finditer(page):
        if found.start() > at:
            parts.append(page[at:found.start()])
            linked += (found.start() - at) * (links > 0)
        at = found.end()
        if found[2] is None:
            continue
        tag = found[2].lower()
        if tag == "a":
            links = 0 if found[1] else 1
        if tag in INLINE:
            continue
        flush()
        if tag in EMPTY:
            continue
        if found[1]:
            for depth in range(len(path) - 1, -1, -1):
                if path[depth][0] == tag:
                    del path[depth:]
                    break
        else:
            if tag in CLOSES_SAME and path and path[-1][0] == tag:
                path.pop()
            names = " ".join(value for match in _NAMES.findall(found[3]) for value in match if value)
            path.append((tag, f"{tag} {names.lower()}".strip()))
    parts.append(page[at:])
    flush()
    return out


def _name_parts(element: str) -> list[str]:
    return [part for part in re.split(r"[^a-z0-9]+", element) if part]


@lru_cache(100_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    """Hashed counts of the names along a path; the last element counts once more."""
    vector = np.zeros(PATH_SIZE, np.float32)
    for element in (*path, *path[-1:]):
        for part in _name_parts(element):
            code = zlib.crc32(part.encode())
            vector[code % PATH_SIZE] += 1 if code & 0x10000 else -1
    return vector


def block_features(blocks: list[tuple[tuple[str, ...], str, float]]) -> np.ndarray:
    """One row of features per block."""
    out = np.zeros((len(blocks), FEATURES), np.float32)
    for i, (path, text, linked) in enumerate(blocks):
        out[i, :PATH_SIZE] = _path_vector(path)
        out[i, -2:] = np.log1p(len(text)) / 5, linked
    done = 0
    for part in text_blocks(pa.array([text for _, text, _ in blocks], pa.large_string())):
        hashes, bounds = words(part)
        row = np.repeat(np.arange(part.n_texts), np.diff(bounds))
        counts = np.bincount(row * WORD_SIZE + (hashes % np.uint64(WORD_SIZE)).astype(np.int64), minlength=part.n_texts * WORD_SIZE).reshape(-1, WORD_SIZE)
        out[done:done + part.n_texts, PATH_SIZE:-2] = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        done += part.n_texts
    return out


def _is_main(path: tuple[str, ...]) -> bool:
    """What the names along a path say about a block."""
    parts = {part for element in path for part in _name_parts(element)}
    return not parts & BOILERPLATE and (bool(parts & CONTENT) or "p" in parts or "h1" in parts)


def _varied(blocks: list, others: list[str], rng: np.random.Generator) -> list:
    """A page with its article renamed and boilerplate put in before, within or after it."""
    pick = lambda items: items[int(rng.integers(len(items)))]
    name = re.sub(r"\w+=", "", pick(_KEPT_NAMES))
    out = [((tuple(name if _name_parts(e)[:1] == ["article"] else e for e in path)), text, linked, _is_main(path)) for path, text, linked in blocks]
    main = next((path for path, _, _, label in out if label), ("html", "body"))
    for _ in range(int(rng.integers(1, 6))):
        at = int(rng.integers(len(out) + 1))
        outer = main[:int(rng.integers(1, len(main) + 1))]
        added = (*outer, re.sub(r"\w+=", "", pick(_ADDED_NAMES)), *pick(((), ("p",), ("div",), ("ul", "li"), ("h1",), ("h3",), ("p",))))
        out[at:at] = [(added, pick(others), float(rng.random() < 0.2), False) for _ in range(int(rng.integers(1, 4)))]
    return out


def _plain(blocks: list, rng: np.random.Generator) -> list:
    """A page whose names tell nothing: the article is any plain element, and so may be what is around and in it."""
    pick = lambda items: items[int(rng.integers(len(items)))]
    random_name = "".join(chr(97 + int(x)) for x in rng.integers(0, 26, 3))
    main = pick((("div",), ("section",), ("table", "tr", "td"), (f"div {random_name}",), ("div", f"div {random_name}"), ()))
    paragraph, heading, around = pick((("p",), ("p",), ("div",), ())), pick((("h1",), ("h2",), ("div",))), rng.random() < 0.5

    def hidden(element: str) -> tuple[str, ...]:
        tag = element.split(" ")[0]
        known = {"article": main, "p": paragraph, "h1": heading}
        return known.get(tag) or (() if tag in known else ("div",) if around and tag in ("nav", "header", "footer", "aside", "main", "form") else (tag,))

    return [(tuple(name for element in path for name in hidden(element)), text, linked, _is_main(path)) for path, text, linked in blocks]


class BlockLabeller:
    """Keeps or drops each block of a page."""

    def __init__(self, seed: int = 0):
        self.network = BiLstm(FEATURES, HIDDEN, 1, seed)

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], seed: int = 0) -> BlockLabeller:
        rng, optimizer = np.random.default_rng(seed), Adam(self.network.weights, RATE)
        for _ in range(EPOCHS):
            # Pages of similar length go together, in random order.
            order = sorted(range(len(pages)), key=lambda i: len(pages[i]) * rng.uniform(0.8, 1.2))
            parts = np.array_split(np.array(order), max(1, len(order) // BATCH))
            parts = [some for part in parts for some in np.array_split(part, min(len(part), 1 + len(part) * max(len(pages[i]) for i in part) // BATCH_BLOCKS))]
            for k in rng.permutation(len(parts)):
                x, mask = padded([pages[i] for i in parts[k]])
                y, _ = padded([labels[i][:, None] for i in parts[k]])
                scores, tape = self.network.forward(x, mask)
                wrong = (1 / (1 + np.exp(-scores)) - y) * mask[:, :, None] / mask.sum()
                optimizer.step(self.network.gradients(tape, wrong.astype(np.float32)))
        return self

    def keeps(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        out: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i in range(len(pages)) if len(pages[i])), key=lambda i: len(pages[i]))
        while order:
            # As many pages at once as the longest of them allows.
            part = order[-max(1, min(128, BATCH_BLOCKS // len(pages[order[-1]]))):]
            del order[-len(part):]
            scores, _ = self.network.forward(*padded([pages[i] for i in part]))
            for k, i in enumerate(part):
                out[i] = scores[:len(pages[i]), k, 0] > 0
        return out


def _pages(block: Block) -> list[str]:
    raw = block.data.tobytes()
    return [raw[a:b].decode("utf-8") for a, b in zip(block.bounds[:-1], block.bounds[1:], strict=True)]


def fit_labeller(pages: DataFrame, seed: int = 0) -> BlockLabeller:
    """Learn from all blocks of up to ``TRAINING_PAGES`` pages, those whose addresses hash lowest."""
    chosen = lowest_hashed(pages.where("html is not null").select("page_id", "html"), "page_id", TRAINING_PAGES)
    sample = [page_blocks(row["html"]) for row in sorted(chosen.collect(), key=lambda row: (row["page_id"] or 0, row["html"]))]
    sample = [blocks for blocks in sample if blocks]
    rng = np.random.default_rng(seed)
    others = [text for blocks in sample for _, text, _ in blocks] or ["text"]
    labelled = [[(*block, _is_main(block[0])) for block in blocks] for blocks in sample]
    labelled += [_varied(blocks, others, rng) for blocks in sample for _ in range(2)]
    labelled += [_plain(blocks, rng) for blocks in sample]
    labeller = BlockLabeller(seed)
    if labelled:
        labeller.fit([block_features([b[:3] for b in page]) for page in labelled], [np.array([b[3] for b in page], np.float32) for page in labelled], seed)
    return labeller


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page, from the whole page.

    Returns one row per input row: ``page_id``, ``url``, ``text`` (the kept blocks in
    page order joined by one space, empty if there are none) and ``n_chars``.  Null
    pages count as empty, and text outside any tag is a block too.  Other columns
    are ignored.
    """
    labeller = fit_labeller(pages)

    def compute(block: Block) -> list:
        blocks = [page_blocks(page) for page in _pages(block)]
        every = [b for page in blocks for b in page]
        features = np.split(block_features(every), np.cumsum([len(page) for page in blocks])[:-1]) if every else [np.zeros((0, FEATURES))] * len(blocks)
        texts = [" ".join(text for (_, text, _), keep in zip(page, kept, strict=True) if keep)
                 for page, kept in zip(blocks, labeller.keeps(features), strict=True)]
        return [texts, np.array([len(text) for text in texts])]

    return with_text_columns(pages.select("page_id", "url", "html"), "html", "text string, n_chars long", compute)
