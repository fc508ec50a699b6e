"""Words of many texts at once, as numpy arrays over the UTF-8 bytes of an Arrow column.

A :class:`TextBlock` holds some consecutive texts of one Arrow batch. Words, lines and word n-grams
are found and hashed for the whole block with array operations, so that a task spends no Python
call on a single word. Blocks are cut at a fixed number of bytes: the memory of a task does not
depend on how many rows an Arrow batch holds, only on the longest single text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

BLOCK_BYTES = 1 << 19
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0 .. base**(size-1) modulo 2**64, kept for later blocks."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        steps = np.full(max(size, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table[:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def running_total(flags: np.ndarray) -> np.ndarray:
    """Totals before each position, one longer than the input."""
    out = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=out[1:])
    return out


class TextBlock:
    """Consecutive texts: their bytes, and the offsets where each begins (one more than texts)."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets, self.size = data, offsets, len(offsets) - 1
        self._sums: dict[bool, np.ndarray] = {}

    @classmethod
    def of(cls, texts: pa.Array) -> TextBlock:
        """Texts of an Arrow string array; null counts as empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if not len(texts):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
        return cls(data, offsets - offsets[0])

    def hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """64-bit hashes of the byte ranges; equal bytes give equal hashes in every block."""
        if lower not in self._sums:
            values = (_LOWER_VALUES if lower else _BYTE_VALUES)[self.data] * _power_table(_MULTIPLIER, len(self.data))
            sums = np.zeros(len(values) + 1, np.uint64)
            np.cumsum(values, out=sums[1:])
            self._sums[lower] = sums
        sums = self._sums[lower]
        return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(sums))[starts])

    def runs(self, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, text number) of the longest runs of bytes of one kind; kind 0 is left out."""
        kind = kinds[self.data].astype(np.int8)
        new = np.ones(len(kind) + 1, bool)
        new[1:-1] = kind[1:] != kind[:-1]
        new[self.offsets] = True
        edges = np.flatnonzero(new)
        starts, ends = edges[:-1], edges[1:]
        full = kind[starts] != 0
        starts, ends = starts[full], ends[full]
        return starts, ends, self.text_of(starts)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, text number) of the words: longest runs without ASCII white space."""
        return self.runs(~SPACES)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """(start, end) of the lines that newlines split the texts into, without the newlines."""
        breaks = np.flatnonzero(self.data == 0x0A)
        return np.sort(np.append(self.offsets[:-1], breaks + 1)), np.sort(np.append(self.offsets[1:], breaks))

    def total(self, per_byte: np.ndarray) -> np.ndarray:
        """Sum of a figure of each byte, for each text."""
        sums = running_total(per_byte)
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]

    def count(self, texts: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        """How often each text number occurs, or the sum of its weights."""
        found = np.bincount(texts, weights, minlength=self.size)
        return found if weights is not None else found.astype(np.int64)


def ngrams(words: np.ndarray, texts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of n consecutive words of the same text, and the index of each one's first word."""
    if len(words) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    last = len(words) - n + 1
    found = np.zeros(last, np.uint64)
    for k in range(n):
        found = (found ^ words[k:k + last]) * np.uint64(_MULTIPLIER) + np.uint64(k + 1)
        found ^= found >> np.uint64(29)
    first = np.flatnonzero(texts[:last] == texts[n - 1:])
    return mix(found[first]), first


def in_text(hashes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Hashes that also tell the texts of a block apart."""
    return mix(hashes ^ (texts.astype(np.uint64) * np.uint64(_INVERSE)))


def blocks(batch: pa.RecordBatch, column: str) -> Iterator[tuple[pa.RecordBatch, TextBlock]]:
    """The batch in slices of about BLOCK_BYTES of text; a longer single text is a slice of its own."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    begin, held = 0, 0
    for i, length in enumerate(lengths):
        if i > begin and held + length > BLOCK_BYTES:
            part = batch.slice(begin, i - begin)
            yield part, TextBlock.of(part.column(column))
            begin, held = i, 0
        held += length
    if begin < len(lengths):
        part = batch.slice(begin)
        yield part, TextBlock.of(part.column(column))


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """df without columns of these names, in any case: an operator's own columns replace them."""
    gone = {n.lower() for n in names}
    return df.select(*(df[f"`{c}`"] for c in df.columns if c.lower() not in gone))


def with_text_columns(df: DataFrame, column: str, added: str,
                      compute: Callable[[TextBlock], list[np.ndarray | pa.Array]], keep: list[str] | None = None) -> DataFrame:
    """df with columns that ``compute`` derives from each block of texts.

    ``added`` is their DDL schema. ``keep`` names the other columns to return (default: all).
    Existing columns with the names of added ones are replaced.
    """
    fields = T.StructType.fromDDL(added)
    source = without(df, [n for n in fields.names if n.lower() != column.lower()])
    kept = [c for c in (source.columns if keep is None else keep) if c in source.columns and c.lower() not in {n.lower() for n in fields.names}]
    schema = T.StructType([source.schema[c] for c in kept] + fields.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, block in blocks(batch, column):
                found = [x if isinstance(x, pa.Array) else pa.array(x) for x in compute(block)]
                yield pa.RecordBatch.from_arrays([part.column(c) for c in kept] + found, names=schema.names)

    return source.select(*dict.fromkeys([*kept, column])).mapInArrow(run, schema)
