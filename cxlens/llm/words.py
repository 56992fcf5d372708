"""Vectorised word hashing of whole texts, shared by the operators on words.

A word is a run of characters other than blank, tab, line feed, vertical tab,
form feed and carriage return; A-Z count as a-z.  Texts are hashed as UTF-8
bytes in blocks, so a batch costs a few numpy passes instead of a Python loop
per word, and memory stays near the size of one block or one document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

BLOCK_CHARS = 1 << 18
_SPACE = re.compile(r"[\x20\x09-\x0D]")
#: Which bytes part words: white space only, or all ASCII characters but letters and digits.
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
NON_LETTERS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_MASK = (1 << 64) - 1


def _byte_values() -> np.ndarray:
    values = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
    values[65:91] = values[97:123]
    return values


_BYTE = _byte_values()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    out = []
    for base in (_BASE, inverse):
        p = np.full(size, base, np.uint64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out[0], out[1]


def _hash_buffer(data: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start offset and hash of every word in a buffer of UTF-8 bytes."""
    space = np.empty(len(data) + 2, bool)
    space[0] = space[-1] = True
    space[1:-1] = parts[data]
    edges = np.flatnonzero(space[1:] != space[:-1])
    start, end = edges[::2], edges[1::2]
    up, down = _powers(1 << max(16, int(len(data)).bit_length()))
    total = np.empty(len(data) + 1, np.uint64)
    total[0] = 0
    np.cumsum(_BYTE[data] * up[: len(data)], out=total[1:])
    return start, mix((total[end] - total[start]) * down[start])


def _pieces(text: str) -> Iterator[str]:
    """Cut a long text at spaces into pieces of about one block."""
    at = 0
    while len(text) - at > BLOCK_CHARS:
        cut = _SPACE.search(text, at + BLOCK_CHARS)
        if cut is None:
            break
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:]


def _encode(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)


def word_blocks(texts: Sequence[str | None], parts: np.ndarray = SPACES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hash all words: (first text, word offsets, hashes) per block of whole texts.

    Text ``first + i`` of a block has the words ``hashes[offsets[i]:offsets[i + 1]]``
    in order.  Null and empty texts have none.  ``parts`` marks the bytes between words.
    """
    i, n = 0, len(texts)
    while i < n:
        size, j, block = 0, i, []
        while j < n and (j == i or size + len(texts[j] or "") <= BLOCK_CHARS):
            block.append(texts[j] or "")
            size += len(block[-1]) + 1
            j += 1
        if j == i + 1:
            hashes = np.concatenate([_hash_buffer(_encode(p), parts)[1] for p in _pieces(block[0])])
            offsets = np.array([0, len(hashes)])
        else:
            raw = [t.encode("utf-8", "surrogatepass") for t in block]
            ends = np.cumsum([0] + [len(r) + 1 for r in raw])
            start, hashes = _hash_buffer(np.frombuffer(b" ".join(raw), np.uint8), parts)
            offsets = np.searchsorted(start, ends)
        yield i, offsets, hashes
        i = j


_PLACES = np.random.default_rng(7).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def shingles(hashes: np.ndarray, size: int = 5) -> np.ndarray:
    """Hash of every run of ``size`` words (at most 64); of the whole sequence when it is shorter."""
    size = min(size, len(hashes))
    if not size:
        return hashes
    last = len(hashes) - size + 1
    total = np.full(last, size, np.uint64)
    for k in range(size):
        total += hashes[k:k + last] * _PLACES[k]
    return mix(total)

