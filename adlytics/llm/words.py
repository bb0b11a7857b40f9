"""Vectorised words of many texts at once.

A word is a run of bytes other than ASCII white space (0x20, 0x09-0x0D), so
splitting works on UTF-8 bytes. Each word gets a 64-bit key that depends only
on its bytes; equal words have equal keys on every machine. Texts are worked
through in blocks of about a megabyte, so memory does not follow their length
but for one key per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
SPACE_BYTES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
ODD_BASE = 0x9E3779B97F4A7C15

_solid = np.ones(256, bool)
_solid[list(SPACE_BYTES)] = False


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly over all 64-bit values, one to one."""
    keys = keys.astype(np.uint64)
    keys ^= keys >> np.uint64(30)
    keys *= np.uint64(0xBF58476D1CE4E5B9)
    keys ^= keys >> np.uint64(27)
    keys *= np.uint64(0x94D049BB133111EB)
    keys ^= keys >> np.uint64(31)
    return keys


_byte_values = mix(np.arange(1, 257, dtype=np.uint64))
_lowered_values = _byte_values.copy()
_lowered_values[ord("A"):ord("Z") + 1] = _byte_values[ord("a"):ord("z") + 1]


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    inverse = np.uint64(pow(ODD_BASE, -1, 1 << 64))
    steps = np.full(length, ODD_BASE, np.uint64)
    back = np.full(length, inverse, np.uint64)
    steps[0] = back[0] = 1
    return np.multiply.accumulate(steps), np.multiply.accumulate(back)


def _keys_of_block(data: np.ndarray, cuts: np.ndarray, values: np.ndarray):
    """Starts, ends and keys of the words of a block; no word crosses a cut."""
    solid = _solid[data]
    before = np.zeros(len(data), bool)
    before[1:] = solid[:-1]
    before[cuts[cuts < len(data)]] = False
    after = np.zeros(len(data), bool)
    after[:-1] = solid[1:]
    after[cuts[cuts > 0] - 1] = False
    starts = np.flatnonzero(solid & ~before)
    ends = np.flatnonzero(solid & ~after) + 1
    forward, back = _powers(BLOCK if len(data) <= BLOCK else len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * forward[:len(data)], out=total[1:])
    return starts, ends, mix((total[ends] - total[starts]) * back[starts])


class Words(NamedTuple):
    """Words of the texts first .. first + len(bounds) - 2 of a batch.

    Those of the i-th of these texts are keys[bounds[i]:bounds[i + 1]];
    starts and ends are byte positions in `data`, where that text begins at
    offsets[i].
    """

    first: int
    bounds: np.ndarray
    keys: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def words_of(texts: pa.Array, lower: bool = True) -> Iterator[Words]:
    """Words of a string or binary column, a block of whole texts at a time.

    NULL counts as the empty text. With `lower`, A-Z equal a-z in the keys.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, where, content = texts.buffers()
    offsets = np.frombuffer(where, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(content, np.uint8) if content else np.zeros(0, np.uint8)
    values = _lowered_values if lower else _byte_values
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK, "right")) - 1)
        part = data[offsets[first]:offsets[last]]
        cuts = offsets[first:last + 1] - offsets[first]
        if len(part) <= BLOCK:
            starts, ends, keys = _keys_of_block(part, cuts, values)
        else:
            starts, ends, keys = _keys_of_long_text(part, values)
        bounds = np.searchsorted(starts, cuts)
        yield Words(first, bounds, keys, starts, ends, part, cuts)
        first = last


def _keys_of_long_text(data: np.ndarray, values: np.ndarray):
    """Like `_keys_of_block` for one text of any length, cut at white space."""
    found, begin, none = [], 0, np.zeros(0, np.int64)
    while begin < len(data):
        end = min(len(data), begin + BLOCK)
        while end < len(data) and _solid[data[end]]:
            gaps = np.flatnonzero(~_solid[data[begin:end]])
            if len(gaps):
                end = begin + int(gaps[-1]) + 1
                break
            end = min(len(data), end + BLOCK)
        starts, ends, keys = _keys_of_block(data[begin:end], none, values)
        found.append((starts + begin, ends + begin, keys))
        begin = end
    return tuple(np.concatenate(parts) for parts in zip(*found))


def runs_of_words(keys: np.ndarray, size: int) -> np.ndarray:
    """One key for each run of `size` consecutive words."""
    count = max(0, len(keys) - size + 1)
    total = np.zeros(count, np.uint64)
    for place in range(size):
        total += keys[place:place + count] * np.uint64(pow(ODD_BASE, place + 1, 1 << 64))
    return mix(total)
