"""Vectorised text handling inside tasks: words and their hashes, computed
with numpy straight on the UTF-8 buffers that Arrow hands over."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Texts are handled in blocks of about this many bytes, so that the working
# arrays stay small however large an Arrow batch is. A longer text is a block
# of its own.
BLOCK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """SplitMix64's finaliser: spreads every input bit over all 64 bits."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64))


class Powers:
    """Powers of an odd base modulo 2**64 and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def __reduce__(self):  # tasks get an empty table, not megabytes
        return Powers, ()

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            n = max(n, 2 * len(self.up), BLOCK_BYTES + 2)
            inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
            self.up = np.cumprod(np.concatenate(([np.uint64(1)], np.full(n, _BASE))), dtype=np.uint64)
            self.down = np.cumprod(np.concatenate(([np.uint64(1)], np.full(n, inverse))), dtype=np.uint64)
        return self.up, self.down


_POWERS = Powers()


class Block(NamedTuple):
    """Texts ``first`` to ``last - 1`` of a column; text i covers
    ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole texts. Null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset: column.offset + n + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.empty(0, dtype=np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
        yield Block(first, last, data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first])
        first = last


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def rolling(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hash`` takes the hash of any byte span."""
    up, _ = _POWERS.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODE[data] * up[: len(data)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans ``[starts, ends)``; equal bytes, equal hash."""
    _, down = _POWERS.upto(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_bounds(block: Block, is_gap: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of bytes outside ``is_gap``, runs ending with
    their text, and for each text the index of its first run (plus the total)."""
    n = len(block.data)
    inner = block.offsets[(block.offsets > 0) & (block.offsets < n)]
    opens = np.ones(n, dtype=bool)
    opens[1:] = is_gap[:-1]
    opens[inner] = True
    closes = np.ones(n, dtype=bool)
    closes[:-1] = is_gap[1:]
    closes[inner - 1] = True
    word = ~is_gap
    starts = np.flatnonzero(opens & word)
    return starts, np.flatnonzero(closes & word) + 1, np.searchsorted(starts, block.offsets)


def space_words(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each white-space separated word (A-Z lower-cased) and the index
    of each text's first word (plus the total)."""
    starts, ends, first = word_bounds(block, _SPACE[block.data])
    return span_hash(rolling(lower_ascii(block.data)), starts, ends), first
