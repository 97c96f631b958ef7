"""Vectorised scans of UTF-8 text inside Arrow tasks: word spans and rolling hashes.

Texts of a batch are scanned as one byte array, in blocks of a bounded size, so memory does
not depend on how many or how long the other texts of the batch are.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19
BASE = 0x9E3779B97F4A7C15
INVERSE_BASE = pow(BASE, -1, 1 << 64)


def mix(values):
    """A bijective scrambling of unsigned 64-bit values (the finaliser of MurmurHash3)."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


def small_batches(batches, rows=512):
    """The same rows in smaller batches, so that few texts are held as Python objects at once, and
    results go back to Spark in small buffers."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def text_blocks(texts, block_bytes=BLOCK_BYTES, block_rows=1 << 30):
    """Yields (first row, byte array, text starts with a final end) per block of rows.
    Null texts count as empty; a text longer than a block gets a block of its own."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + n + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(n, first + block_rows, max(last, first + 1))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


class Powers:
    """Powers of the rolling base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n):
        if len(self.up) < n:
            size = max(n, BLOCK_BYTES + 1)
            self.up, self.down = (
                np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, b, np.uint64)]))
                for b in (BASE, INVERSE_BASE))
        return self.up, self.down


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def prefix_sums(data, powers, codes=BYTE_CODES):
    """Running polynomial sums: the bytes from a to b hash to (s[b] - s[a]) * base**-a."""
    up, _ = powers.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * up[:len(data)], out=sums[1:])
    return sums


def span_hashes(sums, starts, ends, powers):
    """A 64-bit hash of every byte span; equal spans have equal hashes wherever they stand."""
    _, down = powers.upto(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_spans(data, texts, is_space):
    """Starts and ends of the maximal runs of bytes that are not ``is_space``; a run never
    crosses from one text into the next."""
    inside = ~is_space[data]
    edges = texts[:-1][texts[:-1] < len(data)]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[edges] = inside[edges]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    tails = texts[1:][texts[1:] > 0] - 1
    closes[tails] = inside[tails]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1
