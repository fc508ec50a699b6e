"""Token counts of whole texts by a public BPE tokenizer, without running it on every word.

Before the scan, each vocabulary string is encoded by the tokenizer itself; those that come back as
exactly one token are *whole tokens*. In the scan, texts are cut into units that the tokenizer's
own splitting never joins. A unit that is a whole token counts 1. Only the rest is merged, once for
each distinct unit that a task remembers.

Units are cut at ASCII white space, and words of Latin letters, digits and ASCII marks also between
these three kinds. Words with any other character, with apostrophes (contractions) or with ``<``
(special tokens) are one unit each, and the tokenizer's own rules decide on them. This suits
tokenizers that lower-case, drop white space and split letters, digits and marks; others are refused.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderlens.llm.wordarrays import SPACES, TextBlock, running_total, with_text_columns

# Counts that a task remembers for units outside the vocabulary; forgotten together when full.
REMEMBERED_UNITS = 1_000_000

_LETTERS, _DIGITS, _MARKS = 1, 2, 3
_KINDS = np.full(256, _MARKS, np.int8)
_KINDS[SPACES] = 0
_KINDS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = _LETTERS
_KINDS[ord("0"):ord("9") + 1] = _DIGITS
_ODD = np.zeros(256, bool)
_ODD[:0x21] = _ODD[0x7F:] = True
_ODD[[ord("'"), ord("<")]] = True
_ODD &= ~SPACES
# First bytes of U+00C0 to U+023F: Latin letters, but for the three characters below.
_LATIN = np.zeros(256, bool)
_LATIN[0xC3:0xC9] = True
_NOT_PLAIN = [tuple(c.encode()) for c in "\u00d7\u00f7\u0130"]
_PROBE = "Plain words,some 1234 digits...and MARKS!? \u00c9t\u00e9 #x_y 7up"


def odd_bytes(data: np.ndarray) -> np.ndarray:
    """Bytes of characters on which only the tokenizer's own rules decide."""
    odd = _ODD[data]
    latin = np.flatnonzero(_LATIN[data])
    for lead, last in _NOT_PLAIN:
        latin = latin[(data[latin] != lead) | (data[latin + 1] != last)]
    odd[latin] = odd[latin + 1] = False
    return odd


def _hash_strings(strings: list[str]) -> np.ndarray:
    data = [s.encode() for s in strings]
    offsets = np.cumsum([0, *map(len, data)])
    return unit_hashes(TextBlock(np.frombuffer(b"".join(data), np.uint8), offsets), offsets[:-1], offsets[1:])


def unit_hashes(block: TextBlock, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of units in any case, but in their own case where they may hold a special string such as <|endoftext|>."""
    hashes = block.hashes(starts, ends, lower=True)
    angles = running_total(block.data == ord("<"))
    special = angles[ends] > angles[starts]
    if special.any():
        hashes[special] = block.hashes(starts[special], ends[special])
    return hashes


class UnitCounter:
    """Tokens of text units, for one tokenizer file; each Python worker builds one and keeps it."""

    _kept: dict[str, UnitCounter] = {}

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.bytes_as_text = ByteLevel(add_prefix_space=False, use_regex=False)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None) or ""
        strings = sorted({s.removesuffix(suffix) for s in self.tokenizer.get_vocab()} - {""})
        whole = [s for s, n in zip(strings, self.encode(strings)) if n == 1 and s.isascii()]
        self.units = np.sort(_hash_strings(whole))
        self.counts = np.ones(len(self.units), np.int64)
        self.whole_tokens = self.units
        if self(TextBlock.of(pa.array([_PROBE]))).tolist() != self.encode([_PROBE]):
            raise ValueError("this tokenizer doesn't split lower-cased text into letters, digits and marks")

    @classmethod
    def of(cls, definition: str) -> UnitCounter:
        if definition not in cls._kept:
            cls._kept[definition] = cls(definition)
        return cls._kept[definition]

    def encode(self, texts: list[str]) -> list[int]:
        """Token counts by all of the tokenizer's rules."""
        return [len(e.ids) for k in range(0, len(texts), 10_000)
                for e in self.tokenizer.encode_batch_fast(texts[k:k + 10_000], add_special_tokens=False)]

    def merge(self, runs: list[str]) -> list[int]:
        """Token counts of plain runs of letters or marks, by the tokenizer's merges alone."""
        if not runs:
            return []
        space = self.bytes_as_text.pre_tokenize_str(" ")[0][0]
        as_text = self.bytes_as_text.pre_tokenize_str(" ".join(runs).lower())[0][0]
        return [len(self.tokenizer.model.tokenize(x)) for x in as_text.split(space)]

    def __call__(self, block: TextBlock) -> np.ndarray:
        """Token count of each text of the block."""
        starts, ends, texts, plain = units(block)
        distinct, first, which = np.unique(unit_hashes(block, starts, ends), return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self.units, distinct), len(self.units) - 1)
        known = self.units[at] == distinct
        counts = np.where(known, self.counts[at], 0)
        new = np.flatnonzero(~known)
        if len(new):
            data = block.data.tobytes()
            for simple, count in ((True, self.merge), (False, self.encode)):
                some = new[plain[first[new]] == simple]
                counts[some] = count([data[starts[i]:ends[i]].decode() for i in first[some]])
            if len(self.units) > REMEMBERED_UNITS + len(self.whole_tokens):
                self.units, self.counts = self.whole_tokens, np.ones(len(self.whole_tokens), np.int64)
            order = np.argsort(units_now := np.append(self.units, distinct[new]))
            self.units, self.counts = units_now[order], np.append(self.counts, counts[new])[order]
            keep = np.append(True, self.units[1:] != self.units[:-1])
            self.units, self.counts = self.units[keep], self.counts[keep]
        return block.count(texts, counts[which]).astype(np.int64)


def units(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, text number, whether merges alone decide) of the pieces of the texts."""
    starts, ends, texts = block.words()
    sums = running_total(odd_bytes(block.data))
    odd = sums[ends] > sums[starts]
    run_starts, run_ends, run_texts = block.runs(_KINDS)
    cut = ~odd[np.searchsorted(starts, run_starts, "right") - 1] if len(starts) else np.zeros(0, bool)
    run_starts, run_ends, run_texts = run_starts[cut], run_ends[cut], run_texts[cut]
    merged = _KINDS[block.data[run_starts]] != _DIGITS
    return (np.append(starts[odd], run_starts), np.append(ends[odd], run_ends), np.append(texts[odd], run_texts),
            np.append(np.zeros(odd.sum(), bool), merged))


def count_tokens(df: DataFrame, text: str, tokenizer_file: str, context: int = 2048, keep: list[str] | None = None) -> DataFrame:
    """df with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more tokens than ``context``).

    Counts are those of the ``tokenizers`` library for the file, without added special tokens.
    A null or empty text has no bytes and no tokens. ``keep`` names the columns to return beside
    the new ones (default: all). Columns named like the new ones are replaced. The file is read
    here and sent with the tasks, so executors need no copy of it.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = df.sparkSession.sparkContext.broadcast(f.read())

    def compute(block: TextBlock) -> list[np.ndarray]:
        tokens = UnitCounter.of(definition.value)(block)
        return [np.diff(block.offsets), tokens, tokens > context]

    return with_text_columns(df, text, "n_bytes long, n_tokens long, over_limit boolean", compute, keep)
