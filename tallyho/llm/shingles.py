"""Hashes of words and word shingles for whole batches of texts at once.

A word is a run of bytes other than the six ASCII white-space characters, with
A-Z lowered. Each word gets a 64-bit polynomial hash taken from running sums
over the batch's bytes, so no Python loop touches a single word and a text of
any length costs memory in proportion to one chunk besides its words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

CHUNK = 1 << 18
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
WORD = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int) -> np.ndarray:
    factors = np.full(CHUNK, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


POWERS, INVERSES = _powers(BASE), _powers(INVERSE)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array and where each begins; null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the position of each text's first word (one more at the end)."""
    data, offsets = text_bytes(texts)
    begins = np.zeros(len(data) + 1, bool)
    begins[offsets] = True
    hashes, starts, carry, open_word = [], [], np.uint64(0), None
    for at in range(0, len(data), CHUNK):
        part = data[at : at + CHUNK]
        space = (part == 32) | ((part >= 9) & (part <= 13))
        lowered = part + np.uint8(32) * ((part >= 65) & (part <= 90))
        shift = np.uint64(pow(BASE, at, 1 << 64))
        back = np.uint64(pow(INVERSE, at, 1 << 64))
        sums = np.cumsum((lowered.astype(np.uint64) + np.uint64(1)) * POWERS[: len(part)]) * shift + carry
        before = np.concatenate(([carry], sums[:-1]))
        carry = sums[-1]
        new = begins[at : at + len(part)]
        first = ~space & (new | np.concatenate(([open_word is None], space[:-1])))
        follows = np.concatenate((space[1:], [False])) | begins[at + 1 : at + len(part) + 1]
        last = ~space & follows
        if at + len(part) < len(data) and not space[-1]:
            after = data[at + len(part)]
            last[-1] |= after == 32 or 9 <= after <= 13
        i, j = np.flatnonzero(first), np.flatnonzero(last)
        low, scale = before[i], INVERSES[i] * back
        if open_word is not None:
            low, scale = np.concatenate(([open_word[0]], low)), np.concatenate(([open_word[1]], scale))
        hashes.append((sums[j] - low[: len(j)]) * scale[: len(j)])
        open_word = (low[-1], scale[-1]) if len(low) > len(j) else None
        starts.append(i + at)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return mix(np.concatenate(hashes)), np.searchsorted(np.concatenate(starts), offsets)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's distinct shingles of `width` words as sorted hashes.

    A text with fewer words has its whole word sequence as its only shingle; a
    text without words, or null, has none.
    """
    words, firsts = word_hashes(texts)
    windows = words[: max(0, len(words) - width + 1)].copy()
    for k in range(1, width):
        windows = mix(windows * WORD + words[k : k + len(windows)])
    sets = []
    for a, b in zip(firsts[:-1], firsts[1:], strict=True):
        if b - a >= width:
            sets.append(np.unique(windows[a : b - width + 1]))
        elif b > a:
            whole = np.uint64(b - a)
            for w in words[a:b]:
                whole = mix(np.atleast_1d(whole * WORD + w))[0]
            sets.append(np.array([whole], np.uint64))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
