"""Two Bloom filters over a whole corpus: keys seen once, keys seen again.

The filters are cut by the keys' leading bits into parts. Tasks send each part
the places of their keys, written as short distances; one task joins a part and
writes its second filter into a shared file that workers memory-map. So the
filters may be as large as the corpus needs, and no machine holds them whole.

The answer is exact in one direction: a key that occurs twice anywhere is always
reported, a key that occurs once rarely is.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from adlytics.llm.shared import new_shared_folder

#: Bits of the filters that one task joins, as a power of two.
PART = 27
#: Keys that a task gathers before it sends them on.
AT_ONCE = 1 << 21
PLACES = "part long, places binary"
_codec = pa.Codec("zstd", 1)


class SeenTwice:
    """The filter of keys seen again, as a file of 2 ** `power` bits."""

    def __init__(self, path: str, power: int):
        self.path, self.power = path, power

    @cached_property
    def _plane(self) -> np.ndarray:
        return np.memmap(self.path, np.uint8, "r")

    def seen_twice(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key may occur twice; fastest for sorted keys."""
        return _has(self._plane, keys >> np.uint64(64 - self.power))

    def remove(self) -> None:
        """Delete the file, once nothing that asks it is computed any more."""
        os.remove(self.path)
        os.rmdir(os.path.dirname(self.path))


def _has(plane: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (plane[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _put(plane: np.ndarray, places: np.ndarray) -> None:
    """Set the bits at sorted places."""
    if len(places):
        at = (places >> np.uint64(3)).astype(np.int64)
        heads = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
        masks = np.left_shift(np.uint8(1), (places & np.uint64(7)).astype(np.uint8))
        plane[at[heads]] |= np.bitwise_or.reduceat(masks, heads)


def _packed(places: np.ndarray, again: np.ndarray) -> bytes:
    """Sorted places of a part as distances, each with a bit for `again`."""
    steps = (np.diff(places, prepend=np.uint64(0)) << np.uint64(1) | again).astype(np.uint32)
    # Most distances are small: with like bytes side by side, the empty ones cost next to nothing.
    return len(steps).to_bytes(4, "little") + _codec.compress(steps.view(np.uint8).reshape(-1, 4).T.tobytes(), asbytes=True)


def _unpacked(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    size = int.from_bytes(packed[:4], "little")
    spread = np.frombuffer(_codec.decompress(packed[4:], 4 * size, asbytes=True), np.uint8)
    steps = np.ascontiguousarray(spread.reshape(4, size).T).view(np.uint32).ravel()
    return np.cumsum(steps >> 1, dtype=np.uint64), steps & 1 == 1


def keys_seen_twice(rows: DataFrame, keys_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], bits: int) -> SeenTwice:
    """Fill the filters, of at least `bits` bits, with the keys of all rows.

    `keys_of` gives the keys of a batch as evenly spread 64-bit numbers, in any
    pieces. With some three bits or more a key, most single keys are told apart.
    """
    power = max(16, (bits - 1).bit_length())
    part = min(PART, power)
    path = f"{new_shared_folder(rows.sparkSession, 'seen-twice')}/twice"
    with open(path, "wb") as file:
        file.truncate(1 << power - 3)

    def sent(keys: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        places, counts = np.unique(np.concatenate(keys) >> np.uint64(64 - power), return_counts=True)
        parts = places >> np.uint64(part)
        heads = np.flatnonzero(np.r_[True, parts[1:] != parts[:-1]]) if len(parts) else parts
        for begin, end in zip(heads.tolist(), [*heads[1:].tolist(), len(parts)]):
            inside = places[begin:end] & np.uint64((1 << part) - 1)
            yield pa.RecordBatch.from_pydict({"part": pa.array([int(parts[begin])], pa.int64()),
                                              "places": pa.array([_packed(inside, counts[begin:end] > 1)], pa.binary())})

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for keys in keys_of(batch):
                held.append(keys)
                size += len(keys)
                if size >= AT_ONCE:
                    yield from sent(held)
                    held, size = [], 0
        if size:
            yield from sent(held)

    def write(number: int, twice: np.ndarray) -> pa.RecordBatch:
        with open(path, "r+b") as file:
            file.seek(number << part - 3)
            file.write(twice.tobytes())
        return pa.RecordBatch.from_pydict({"part": pa.array([number], pa.int64())})

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = once = twice = None
        for batch in batches:
            for number, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
                if number != current:
                    if current is not None:
                        yield write(current, twice)
                    current, once, twice = number, *np.zeros((2, 1 << part - 3), np.uint8)
                places, again = _unpacked(packed.as_py())
                _put(twice, places[again | _has(once, places)])
                _put(once, places)
        if current is not None:
            yield write(current, twice)

    parts = rows.mapInArrow(send, PLACES).repartition(1 << power - part, "part").sortWithinPartitions("part")
    parts.mapInArrow(join, "part long").write.format("noop").mode("overwrite").save()
    return SeenTwice(path, power)
