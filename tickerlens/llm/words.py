"""Words of whole batches of texts as numbers, for operators that count and compare runs of words."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Bytes of text handled at once.
BLOCK_BYTES = 4 << 20
#: Multiplier of the rolling hash; odd, so that it has an inverse.
BASE = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """All words of a batch, text after text."""

    codes: np.ndarray  #: which of the distinct words each word is
    text: np.ndarray  #: number of the text that holds it
    joined: np.ndarray  #: True if no break or text end lies between a word and the next one
    distinct: pa.Array  #: the distinct words, as bytes

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, the same in all batches."""
        known = np.fromiter(map(xxhash.xxh64_intdigest, self.distinct.to_pylist()), np.uint64, len(self.distinct))
        return known[self.codes]


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[slice]:
    """Slices of neighbouring texts with about ``size`` bytes each; a longer text is one slice."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(texts):
        done = ends[first - 1] if first else 0
        last = max(int(np.searchsorted(ends, done + size, "right")), first + 1)
        yield slice(first, last)
        first = last


def split_words(texts: pa.Array, blanks: bytes, breaks: bytes = b"", lower: bool = False) -> Words:
    """Words of ``texts``: runs of bytes that are neither ``blanks`` nor ``breaks``.

    ``lower`` turns A to Z into small letters.  NULL and empty texts have no words.
    """
    texts = pa.concat_arrays([texts.cast(pa.binary()).fill_null(b"")])
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int32)
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    bounds = offsets - offsets[0]

    letters = np.arange(256, dtype=np.uint8)
    if lower:
        letters[65:91] += 32
    ends = np.zeros(256, bool)
    ends[[*blanks, *breaks]] = True
    inside = ~ends[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts = bounds[:-1][bounds[:-1] < len(data)]
    first[starts] = inside[starts]
    at = np.flatnonzero(first)

    text = np.searchsorted(bounds, at, "right") - 1
    joined = np.zeros(len(at), bool)
    joined[:-1] = text[1:] == text[:-1]
    if breaks:
        cut = np.zeros(256, bool)
        cut[[*breaks]] = True
        passed = np.cumsum(cut[data], dtype=np.int32)[at]
        joined[:-1] &= passed[1:] == passed[:-1]

    places = np.append(np.cumsum(inside, dtype=np.int32)[at] - 1, inside.sum()).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(places), pa.py_buffer(letters[data[inside]])])
    coded = words.dictionary_encode()
    return Words(coded.indices.to_numpy().astype(np.int64), text, joined, coded.dictionary)


def rolling(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` neighbours; one per place where a whole run starts.

    Runs are put together from runs of half the length, so long runs cost little more than short ones.
    """
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    if size == 1:
        return hashes
    half = size // 2
    left, right = rolling(hashes, half), rolling(hashes, size - half)
    count = len(hashes) - size + 1
    return left[:count] * np.uint64(pow(int(BASE), size - half, 1 << 64)) + right[half : half + count]
