"""Arrays that one task writes to a shared folder and others memory-map.

A reader holds only the pages it touches, so what is shared may outgrow the
memory of any machine.
"""

from __future__ import annotations

import os
import uuid
from functools import lru_cache

import numpy as np


def write_array(folder: str, name: str, array: np.ndarray) -> None:
    """Write a file whole or not at all, so a task may run again."""
    partial = f"{folder}/{name}.{uuid.uuid4().hex}.part"
    array.tofile(partial)
    os.replace(partial, f"{folder}/{name}")


@lru_cache(maxsize=4096)
def mapped(path: str, kind: str) -> np.ndarray:
    """The array in a file; a missing file is an error, as it means that the folder isn't mounted here."""
    return np.memmap(path, kind, "r") if os.path.getsize(path) else np.zeros(0, kind)


def places_in(sorted_keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted key would be in sorted keys, and whether it is there."""
    if not len(sorted_keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    places = np.minimum(np.searchsorted(sorted_keys, wanted), len(sorted_keys) - 1)
    return places, sorted_keys[places] == wanted
