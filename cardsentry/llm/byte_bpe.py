"""Byte-level BPE encoding and decoding with a public rank file.

Texts are cut into pieces without regular expressions.  Every code point gets a
class (letter, number, white space, other), and each position the transition of a
small automaton: a function from the state before a character to the state after it.
Functions compose associatively and only a few dozen compositions exist, so a scan
over their numbers gives the state at every position, and with it the boundaries.
The pairs of each distinct piece are merged once, by the tiktoken library, and kept
in a cache of bounded size.  Decoding places the bytes of all tokens of a batch by
their offsets.

The pieces are those of the split pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
"""

from __future__ import annotations

import base64
import hashlib
import os
import sys
import unicodedata
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.frames import with_text_columns
from cardsentry.llm.textarrays import Block

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
CACHED_PIECES = 300_000

#: Classes of characters, and the symbols that the automaton reads besides them: quotes before
#: an ending such as 's or 're, and the last white space before another character.
OTHER, LETTER, NUMBER, SPACE, SHORT_QUOTE, LONG_QUOTE, LAST_BLANK, LAST_SPACE = range(8)
SYMBOLS = 8
#: States besides OTHER, LETTER, NUMBER and SPACE, which stand for a piece of that class.
CLOSED, AFTER_BLANK, IN_ENDING, IN_LONG_ENDING = range(4, 8)
STATES = 8
#: Positions that the scan composes one after another; it takes all such rows at once.
ROW = 128
_WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_SHORT_ENDINGS, _LONG_ENDINGS = "stmd", ("re", "ve", "ll")


@cache
def character_classes() -> np.ndarray:
    """Class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(i))[0], OTHER) for i in range(sys.maxunicode + 1)), np.uint8, sys.maxunicode + 1)
    table[_WHITE_SPACE] = SPACE
    return table


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """State after a character of this symbol, and whether it starts a piece."""
    if state in (IN_ENDING, IN_LONG_ENDING):
        return (CLOSED if state == IN_ENDING else IN_ENDING), False
    if symbol in (LETTER, NUMBER, OTHER):
        return symbol, state not in (symbol, AFTER_BLANK)
    if symbol in (SHORT_QUOTE, LONG_QUOTE):
        if state in (OTHER, AFTER_BLANK):
            return OTHER, False
        return (IN_ENDING if symbol == SHORT_QUOTE else IN_LONG_ENDING), True
    if symbol == SPACE:
        return SPACE, state != SPACE
    return (AFTER_BLANK if symbol == LAST_BLANK else CLOSED), True


@cache
def transitions() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The automaton as functions that compose.

    Returns the function of each symbol, the number of the composition of each two
    functions, the state that each function leads to from ``CLOSED``, and whether a
    symbol (column) starts a piece in a state (row).  Symbols from ``SYMBOLS`` on
    are those of a text's first character: they forget the state before them.
    """
    steps = [[_step(state, symbol) for state in range(STATES)] for symbol in range(SYMBOLS)]
    functions = [tuple(state for state, _ in row) for row in steps] + [(row[CLOSED][0],) * STATES for row in steps]
    number = {f: i for i, f in enumerate(dict.fromkeys([tuple(range(STATES)), *functions]))}
    found = list(number)
    for first in found:  # grows until no composition is new
        for then in functions:
            both = tuple(then[state] for state in first)
            if both not in number:
                number[both] = len(found)
                found.append(both)
    composed = np.array([[number[tuple(then[state] for state in first)] for then in found] for first in found], np.int16)
    starts = np.array([[row[state][1] for row in steps] + [True] * SYMBOLS for state in range(STATES)])
    return np.array([number[f] for f in functions], np.int16), composed, np.array([f[CLOSED] for f in found], np.int8), starts


def composed_before(functions: np.ndarray, composed: np.ndarray) -> np.ndarray:
    """For each position, the composition of all functions before it.

    The positions are laid out in rows.  All rows are composed side by side, then the
    rows' totals in the same way, and each row takes in what the rows before it do.
    """
    n = len(functions)
    if n <= ROW:
        out = np.zeros(n, functions.dtype)
        for i in range(1, n):
            out[i] = composed[out[i - 1], functions[i - 1]]
        return out
    columns = np.ascontiguousarray(np.pad(functions, (0, -n % ROW)).reshape(-1, ROW).T)
    before = np.zeros((ROW + 1, columns.shape[1]), functions.dtype)
    for i in range(ROW):
        before[i + 1] = composed[before[i], columns[i]]
    carried = composed_before(before[ROW], composed)
    return composed[carried, before[:ROW]].T.reshape(-1)[:n]


def piece_starts(points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Positions at which pieces start, for texts that lie one after another in ``points``."""
    n = len(points)
    if n == 0:
        return np.zeros(0, np.int64)
    symbols = character_classes()[points]
    opens = np.zeros(n + 1, bool)
    opens[bounds] = True
    # Of white space before other characters, the last one stands apart, and a blank there belongs to what follows.
    last = (symbols == SPACE) & ~opens[1:] & (np.roll(symbols, -1) != SPACE)
    quotes = np.flatnonzero(points == 0x27)
    if len(quotes):
        after = np.concatenate([np.where(points < 128, points, 0), np.zeros(2, points.dtype)])
        room = bounds[np.searchsorted(bounds, quotes, "right")] - quotes
        symbols[quotes[np.isin(after[quotes + 1], [ord(c) for c in _SHORT_ENDINGS]) & (room > 1)]] = SHORT_QUOTE
        for a, b in _LONG_ENDINGS:
            symbols[quotes[(after[quotes + 1] == ord(a)) & (after[quotes + 2] == ord(b)) & (room > 2)]] = LONG_QUOTE
    symbols[last] = np.where(points[last] == 0x20, LAST_BLANK, LAST_SPACE)
    symbols[opens[:-1]] += SYMBOLS
    functions, composed, state, starts = transitions()
    return np.flatnonzero(starts[state[composed_before(functions[symbols], composed)], symbols])


def load_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class Codec(dict):
    """Maps pieces to their token ids and remembers them; it starts anew when it is full."""

    def __init__(self, path: str):
        super().__init__()
        # Merges the pairs of one piece; the pattern takes the piece as it is.
        ranks = load_ranks(path)
        self.merger = tiktoken.Encoding("pieces", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_offsets = np.cumsum([0, *map(len, tokens)])

    def learn(self, pieces: set[str]) -> None:
        """Make sure that the ids of all these pieces are at hand."""
        missing = pieces.difference(self)
        if len(self) + len(missing) > CACHED_PIECES:
            self.clear()
            missing = pieces
        self.update(zip(missing, map(tuple, map(self.merger.encode_ordinary, missing)), strict=True))

    def encode(self, block: Block) -> Iterator[list[int]]:
        """Token ids of each text of a block."""
        text = block.data.tobytes().decode("utf-8")
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        characters = np.flatnonzero((block.data & 0xC0) != 0x80)
        texts = np.searchsorted(characters, block.bounds)
        starts = piece_starts(points, texts)
        cuts = [*starts.tolist(), len(text)]
        pieces = [text[a:b] for a, b in pairwise(cuts)]
        self.learn(set(pieces))
        for low, high in pairwise(np.searchsorted(starts, texts)):
            yield list(chain.from_iterable(map(self.__getitem__, pieces[low:high])))

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """Where each token starts in the decoded bytes, and where the last one ends."""
        return np.concatenate([[0], np.cumsum(self.token_offsets[ids + 1] - self.token_offsets[ids])])

    def decode(self, rows: Sequence[Sequence[int]]) -> list[bytes]:
        """The bytes of each row of ids."""
        ids = np.fromiter(chain.from_iterable(rows), np.int64)
        offsets = self.offsets(ids)
        source = np.arange(offsets[-1]) + np.repeat(self.token_offsets[ids] - offsets[:-1], np.diff(offsets))
        data = self.token_bytes[source].tobytes()
        ends = offsets[np.cumsum([0, *map(len, rows)])]
        return [data[a:b] for a, b in pairwise(ends.tolist())]


@cache
def _codec(path: str) -> Codec:
    return Codec(path)


def _rank_path(folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def encode_texts(documents: DataFrame, text_col: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """Replace the text column by ``ids``, the token ids of the whole text.

    Null and empty texts have no ids.  All other columns and rows stay, but for a column
    ``ids``, which is replaced.
    ``tokenizer_dir`` is a folder that every executor can read; by default the one
    that TOKENIZER_DIR names.
    """
    def compute(block: Block) -> list:
        rows = [np.array(ids, np.int32) for ids in _codec(_rank_path(tokenizer_dir)).encode(block)]
        ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
        return [pa.ListArray.from_arrays(ends, np.concatenate(rows))]

    return with_text_columns(documents.drop("ids"), text_col, "ids array<int>", compute)


def decode_ids(encoded: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Replace ``ids`` by ``text``; null ids give null."""
    @F.pandas_udf("string")
    def decoded(ids):
        texts = _codec(_rank_path(tokenizer_dir)).decode([() if row is None else row for row in ids])
        return pd.Series([None if row is None else text.decode("utf-8", "replace") for row, text in zip(ids, texts, strict=True)], dtype=object)

    return encoded.withColumn("text", decoded("ids")).drop("ids")


def token_digests(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every text, decode its ids, and return the number of ids and digests of both.

    ``ids_sha256`` is over the decimal ids joined by commas, ``decoded_sha256`` over
    the decoded bytes.  Null texts count as empty.  Other columns are ignored.
    """
    def compute(block: Block) -> list:
        codec = _codec(_rank_path(tokenizer_dir))
        rows = list(codec.encode(block))
        digests = [hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest() for ids in rows]
        return [np.array([*map(len, rows)], np.int64), digests, [hashlib.sha256(text).hexdigest() for text in codec.decode(rows)]]

    texts = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return with_text_columns(texts, "text", "n_tokens long, ids_sha256 string, decoded_sha256 string", compute)
