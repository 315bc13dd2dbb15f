"""Personal data in texts: exact patterns, and a tagger for other spellings.

E-mail addresses, IP addresses, card and phone numbers in their usual forms are
found by patterns.  A character-level bidirectional LSTM with a conditional random
field learns from these spans, and from respelled copies of them, to find forms
that the patterns miss, such as ``ann [at] mail [dot] com``.

Whatever the tagger proposes must hold digits, or an at sign or the word "at" with a
dotted name after it.  So it reads the stretches around all of these, and skips only
text where no proposal could stand.  Long stretches are read in overlapping windows;
the scores of each character are averaged over its windows and the best sequence of
tags is chosen over the whole stretch at once.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.frames import lowest_hashed, with_text_columns
from cardsentry.llm.quality_model import Adam
from cardsentry.llm.recurrent import BiLstm
from cardsentry.llm.textarrays import Block

KINDS = ("email", "ip", "card", "phone")
#: Texts that the tagger learns from at most.
TRAINING_TEXTS = 1500
HIDDEN, EPOCHS, BATCH, RATE = 24, 12, 64, 0.01
MARGIN, WINDOW, STEP = 40, 96, 48
#: Longest name before the at sign that mail systems accept.
LOCAL_SIZE = 64
TAGS = 1 + 2 * len(KINDS)
_CHARACTERS = 97

_LOCAL = "".join(map(chr, [*range(48, 58), *range(65, 91), *range(97, 123)])) + "._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_AT = r"(?:@|\b(?i:at)\b\s*+[\])}>]?)\s*+"
_HOST = r"[\w-]+(?:\s*+(?:\.|(?:[\[({<]\s*+)?\b(?i:dot)\b\s*+[\])}>]?)\s*+[\w-]+)+"
_SPELLED = re.compile(rf"[\w.%+-]+\s*+(?:[\[({{<]\s*+)?{_AT}{_HOST}")
_ANCHOR = re.compile(rf"[0-9]+|{_AT}{_HOST}")


def passes_luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _is_ip(parts) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all usual forms, by kind and start; kinds may overlap."""
    spans, free, at = [], 0, text.find("@")
    while at >= 0:
        local = len(text[free:at].rstrip(_LOCAL)) + free
        if local < at and (domain := _DOMAIN.match(text, at + 1)):
            spans.append((0, local, domain.end()))
            free = domain.end()
        else:
            free = at + 1
        at = text.find("@", free)
    if re.search("[0-9]", text):
        spans += [(1, *m.span()) for m in _IP.finditer(text) if _is_ip(m.groups())]
        spans += [(2, *m.span()) for m in _CARD.finditer(text) if 13 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d)]
        spans += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return spans


def _is_plausible(kind: int, text: str) -> bool:
    """Whether a tagged span in an unusual form has the parts that its kind needs."""
    digits = _digits(text)
    if kind == 0:
        return _SPELLED.fullmatch(text) is not None
    if kind == 1:
        parts = re.findall(r"[0-9]+", text)
        return len(parts) == 4 and _is_ip(parts)
    if kind == 2:
        return 13 <= len(digits) <= 19 and passes_luhn(digits)
    return 9 <= len(digits) <= 15 and re.fullmatch(r"[0-9]+|.*[A-Za-z].*", text) is None


def stretches(text: str) -> list[tuple[int, int]]:
    """Parts of a text that can hold personal data, each with some text around it."""
    out: list[tuple[int, int]] = []
    for found in _ANCHOR.finditer(text):
        before = MARGIN if found[0][0].isdigit() else MARGIN + LOCAL_SIZE
        low, high = max(0, found.start() - before), min(len(text), found.end() + MARGIN)
        while out and low <= out[-1][1]:
            low = min(low, out.pop()[0])
        out.append((low, high))
    return out


def _one_hot(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.eye(_CHARACTERS, dtype=np.float32)[np.where((points >= 32) & (points < 127), points - 31, np.where(points < 32, 0, 96))]


def _tags(length: int, spans: list[tuple[int, int, int]]) -> np.ndarray:
    """0 outside; 1 + 2 * kind at the start of a span, the next number within it."""
    tags = np.zeros(length, np.int64)
    for kind, start, end in spans:
        if not tags[start:end].any():
            tags[start:end] = 2 + 2 * kind
            tags[start] = 1 + 2 * kind
    return tags


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class SpanTagger:
    """BiLSTM scores per character and learned transitions between tags."""

    def __init__(self, seed: int = 0):
        self.network = BiLstm(_CHARACTERS, HIDDEN, TAGS, seed)
        self.transitions = np.zeros((TAGS, TAGS), np.float32)

    def _loss_gradients(self, scores: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of the mean negative log-likelihood by scores (steps, rows, tags) and transitions."""
        steps, rows, _ = scores.shape
        ahead, back = scores.copy(), np.zeros_like(scores)
        for t in range(1, steps):
            ahead[t] += _log_sum(ahead[t - 1][:, :, None] + self.transitions, 1)
        for t in range(steps - 2, -1, -1):
            back[t] = _log_sum(self.transitions + (scores[t + 1] + back[t + 1])[:, None, :], 2)
        whole = _log_sum(ahead[-1], 1)
        d_scores = np.exp(ahead + back - whole[:, None])
        pairs = np.exp(ahead[:-1, :, :, None] + self.transitions + (scores + back)[1:, :, None, :] - whole[:, None, None]).sum(axis=(0, 1))
        np.subtract.at(d_scores, (np.arange(steps)[:, None], np.arange(rows), tags), 1)
        np.subtract.at(pairs, (tags[:-1], tags[1:]), 1)
        return d_scores / rows, pairs / rows

    def fit(self, texts: list[str], tags: list[np.ndarray], seed: int = 0) -> SpanTagger:
        """Learn from windows that start anywhere in the texts; short texts are padded with blanks."""
        rng = np.random.default_rng(seed)
        weights = self.network.weights | {"transitions": self.transitions}
        optimizer = Adam(weights, RATE)
        for _ in range(EPOCHS):
            for part in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // BATCH)):
                x, y = [], []
                for i in part:
                    start = int(rng.integers(0, max(1, len(texts[i]) - WINDOW + 1)))
                    x.append(_one_hot(texts[i][start:start + WINDOW].ljust(WINDOW)))
                    y.append(np.pad(tags[i][start:start + WINDOW], (0, WINDOW))[:WINDOW])
                scores, tape = self.network.forward(np.stack(x, 1), np.ones((WINDOW, len(part)), np.float32))
                d_scores, d_transitions = self._loss_gradients(scores, np.stack(y, 1))
                optimizer.step(self.network.gradients(tape, d_scores.astype(np.float32)) | {"transitions": d_transitions})
        return self

    def scores(self, texts: list[str]) -> list[np.ndarray]:
        """Scores of every character, averaged over the windows that hold it."""
        places = [(i, start) for i, text in enumerate(texts) for start in range(0, max(1, len(text) - WINDOW + STEP), STEP)]
        total = [np.zeros((len(text), TAGS), np.float32) for text in texts]
        times = [np.zeros((len(text), 1), np.float32) for text in texts]
        for low in range(0, len(places), 512):
            part = places[low:low + 512]
            x = np.stack([_one_hot(texts[i][start:start + WINDOW].ljust(WINDOW)) for i, start in part], 1)
            found, _ = self.network.forward(x, np.ones(x.shape[:2], np.float32))
            for k, (i, start) in enumerate(part):
                size = min(WINDOW, len(texts[i]) - start)
                total[i][start:start + size] += found[:size, k]
                times[i][start:start + size] += 1
        return [a / b for a, b in zip(total, times, strict=True)]

    def spans(self, texts: list[str]) -> list[list[tuple[int, int, int]]]:
        """Best tags of each whole text, as spans."""
        return [self._decode(scores) for scores in self.scores(texts)]

    def _decode(self, scores: np.ndarray) -> list[tuple[int, int, int]]:
        best, came = scores[0], np.zeros(scores.shape, np.int64)
        for t in range(1, len(scores)):
            paths = best[:, None] + self.transitions
            came[t] = paths.argmax(axis=0)
            best = paths.max(axis=0) + scores[t]
        tag, tags = int(best.argmax()), []
        for t in range(len(scores) - 1, -1, -1):
            tags.append(tag)
            tag = int(came[t, tag])
        out: list[tuple[int, int, int]] = []
        for at, tag in enumerate(reversed(tags)):
            kind = (tag - 1) // 2
            if tag and tag % 2 == 0 and out and out[-1][0] == kind and out[-1][2] == at:
                out[-1] = (kind, out[-1][1], at + 1)
            elif tag:
                out.append((kind, at, at + 1))
        return out


def respell(kind: int, text: str, rng: np.random.Generator) -> str:
    """Another way to write the same personal data."""
    pick = lambda *forms: forms[int(rng.integers(len(forms)))]
    if kind == 0:
        at, dot = pick((" at ", " dot "), (" [at] ", " [dot] "), ("(at)", "(dot)"), (" @ ", "."), ("[at]", "."))
        name, _, domain = text.partition("@")
        return name + at + domain.replace(".", dot)
    if kind == 1:
        return text.replace(".", pick(" . ", "[.]", "(.)"))
    digits = _digits(text)
    if kind == 2:
        return pick(".", "/", "  ", " - ").join(digits[i:i + 4] for i in range(0, len(digits), 4))
    area, first, last = digits[-10:-7], digits[-7:-4], digits[-4:]
    return pick(f"({area}) {first}-{last}", f"{area}-{first}-{last}", f"{area}.{first}.{last}", f"00{digits[:-10]} {area} {first} {last}")


def fit_tagger(documents: DataFrame, seed: int = 0) -> SpanTagger | None:
    """Learn from all stretches of up to ``TRAINING_TEXTS`` texts with digits or at signs, those whose ids hash lowest.

    Half of the examples have their spans respelled.  Without any span there is no tagger.
    """
    sample = lowest_hashed(documents.where(F.col("text").rlike("[0-9@]")).select("doc_id", "text"), "doc_id", TRAINING_TEXTS)

    def compute(block: Block) -> list:
        return [[[text[a:b] for a, b in stretches(text)] for text in _texts(block)]]

    rows = sorted(with_text_columns(sample, "text", "parts array<string>", compute).collect(), key=lambda row: (row["doc_id"] or 0, row["parts"]))
    rng, texts, tags = np.random.default_rng(seed), [], []
    for part in (part for row in rows for part in row["parts"]):
        spans = sorted(pattern_spans(part), key=lambda span: span[1])
        texts.append(part)
        tags.append(_tags(len(part), spans))
        out, at, moved = "", 0, []
        for kind, start, end in spans:
            if start >= at:
                out += part[at:start]
                new = respell(kind, part[start:end], rng)
                moved.append((kind, len(out), len(out) + len(new)))
                out, at = out + new, end
        if moved:
            out += part[at:]
            texts.append(out)
            tags.append(_tags(len(out), moved))
    return SpanTagger(seed).fit(texts, tags, seed) if any(t.any() for t in tags) else None


def _texts(block: Block) -> list[str]:
    raw = block.data.tobytes()
    return [raw[a:b].decode("utf-8") for a, b in zip(block.bounds[:-1], block.bounds[1:], strict=True)]


def _all_spans(texts: list[str], tagger: SpanTagger | None) -> list[tuple[list, list]]:
    """Pattern spans, and spans that only the tagger finds, of each text."""
    found = [(pattern_spans(text), []) for text in texts]
    places = [(i, low, high) for i, text in enumerate(texts) for low, high in stretches(text)] if tagger else []
    for (i, low, _), spans in zip(places, tagger.spans([texts[i][low:high] for i, low, high in places]) if places else [], strict=True):
        for kind, start, end in spans:
            start, end = start + low, end + low
            free = all(end <= a or b <= start for _, a, b in found[i][0])
            whole = not (texts[i][max(0, start - 1):start] + texts[i][end:end + 1]).strip().isdigit()
            if free and whole and _is_plausible(kind, texts[i][start:end]):
                found[i][1].append((kind, start, end))
    return found


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in sorted(spans))


def find_personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find personal data in every whole text.

    Returns one row per input row: ``doc_id``; the number of pattern spans of each
    kind; ``base_sha256``, a digest of these spans; ``spans``, all spans as
    ``kind:start:end`` in characters, joined by commas; and ``n_added``, how many of
    them only the tagger found.  Null texts count as empty.  Other columns are ignored.
    """
    texts = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    tagger = fit_tagger(texts)

    def compute(block: Block) -> list:
        found = _all_spans(_texts(block), tagger)
        counts = [np.array([sum(kind == k for kind, _, _ in base) for base, _ in found]) for k in range(len(KINDS))]
        return [*counts, [hashlib.sha256(_joined(base).encode()).hexdigest() for base, _ in found],
                [_joined(base + added) for base, added in found], np.array([len(added) for _, added in found])]

    return with_text_columns(texts, "text", ", ".join(f"n_{kind} long" for kind in KINDS) + ", base_sha256 string, spans string, n_added long", compute)


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """Replace personal data by ``<EMAIL>``, ``<IP>``, ``<CARD>`` and ``<PHONE>``; null texts stay null."""
    tagger = fit_tagger(documents)

    @F.pandas_udf("string")
    def masked(column: pd.Series) -> pd.Series:
        texts = [text or "" for text in column]
        out = []
        for text, (base, added) in zip(texts, _all_spans(texts, tagger), strict=True):
            parts, at = [], 0
            for kind, start, end in sorted(base + added, key=lambda span: (span[1], -span[2])):
                if end > at:
                    parts += [text[at:start], f"<{KINDS[kind].upper()}>"] if start >= at else []
                    at = end
            out.append("".join([*parts, text[at:]]))
        return pd.Series(out, dtype=object).where(column.notna(), None)

    return documents.withColumn("text", masked("text"))
