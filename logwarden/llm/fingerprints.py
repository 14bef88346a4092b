"""Word and shingle fingerprints of many texts at once, from the UTF-8 bytes of an Arrow column.

A word's fingerprint is a polynomial of its bytes, read off running sums, so no
Python object is made for any word. All hashes are 64-bit and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
ORDER = 0xC2B2AE3D27D4EB4F
BLOCK_BYTES = 1 << 21

_letters = np.arange(256, dtype=np.uint8)
LOWER = np.where((_letters >= 65) & (_letters <= 90), _letters + 32, _letters).astype(np.uint8)
#: Bytes that belong to words: all but ASCII white space, or only digits, ASCII letters and all beyond ASCII.
SPACED = ~np.isin(_letters, [9, 10, 11, 12, 13, 32])
ALNUM = ((_letters >= 48) & (_letters <= 57)) | ((_letters >= 97) & (_letters <= 122)) | (_letters >= 128)

_powers: dict[int, np.ndarray] = {}


def powers(of: int, n: int) -> np.ndarray:
    """``of`` to the powers 0 to ``n`` - 1, modulo 2**64."""
    if of not in _powers or len(_powers[of]) < n:
        _powers[of] = np.cumprod(np.r_[np.uint64(1), np.full(max(n, BLOCK_BYTES), of, np.uint64)], dtype=np.uint64)
    return _powers[of][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


@dataclass
class Words:
    """Words of consecutive texts: text ``k`` has those from ``first[k]`` to ``first[k + 1]``.

    ``begins`` and ``ends`` are the words' places among the bytes of all the texts.
    """

    hashes: np.ndarray
    first: np.ndarray
    begins: np.ndarray
    ends: np.ndarray


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Row number, bytes and text offsets of runs of whole texts of about ``size`` bytes; null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, data[offsets[row]: offsets[end]], offsets[row: end + 1] - offsets[row]
        row = end


def words(data: np.ndarray, offsets: np.ndarray, of_words: np.ndarray = SPACED) -> Words:
    """Fingerprints of the words of each text, with A-Z as a-z."""
    n = len(data)
    if not n:
        none = np.empty(0, np.int64)
        return Words(none.view(np.uint64), np.zeros(len(offsets), np.int64), none, none)
    low = LOWER[data]
    inside = of_words[low]
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    begins = np.flatnonzero(inside & (np.r_[True, ~inside[:-1]] | cut[:-1]))
    ends = np.flatnonzero(inside & (np.r_[~inside[1:], True] | cut[1:])) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((low.astype(np.uint64) + np.uint64(1)) * powers(BASE, n), out=sums[1:])
    hashes = mixed((sums[ends] - sums[begins]) * powers(INVERSE, n)[begins])
    return Words(hashes, np.searchsorted(begins, offsets), begins, ends)


def windows(found: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words in one text, and the offsets of each text's runs.

    A text of fewer words, but not none, has one run: all its words.
    """
    h, first = found.hashes, found.first
    counts = np.diff(first)
    weights = powers(ORDER, length + 1)
    runs = np.zeros(len(h), np.uint64)
    for k in range(length):
        runs[: len(h) - k] += h[k:] * weights[k]
    runs = mixed(runs)
    places = np.arange(len(h)) - np.repeat(first[:-1], counts)
    keep = places + length <= np.repeat(counts, counts)
    for k in np.flatnonzero((counts > 0) & (counts < length)):
        own = h[first[k]: first[k + 1]]
        runs[first[k]] = mixed(np.array([(own * weights[: len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))]))[0]
        keep[first[k]] = True
    return runs[keep], np.r_[0, np.cumsum(keep)][first]
