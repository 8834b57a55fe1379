"""Texts cut into pieces, with the work on each distinct piece done once per worker."""

from __future__ import annotations

import sys
from array import array
from collections.abc import Callable, Iterable
from itertools import accumulate, chain, islice, repeat
from types import SimpleNamespace
from typing import TypeVar

import numpy as np
import pyarrow as pa

# A worker starts anew when it knows this many pieces.
KNOWN_PIECES = 800_000

Kept = TypeVar("Kept")


def kept_by_worker(key: str, make: Callable[[], Kept]) -> Kept:
    """What ``make()`` returned when this Python worker first asked for ``key``.

    Spark runs many tasks in one worker but sends each its functions anew, so
    what a later task shall find can't be a global of this package.  It must
    not influence results, only save work.
    """
    held = sys.modules.setdefault("_ingestlens_worker", SimpleNamespace(found={})).found
    if key not in held:
        held[key] = make()
    return held[key]


def byte_table(ranges: Iterable[tuple[int, int]]) -> np.ndarray:
    """For every byte value, whether one of the (inclusive) ranges holds it."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first:last + 1] = True
    return table


def cut_pieces(flat: np.ndarray, offsets: np.ndarray, inside: np.ndarray,
               cuts: np.ndarray | None = None) -> tuple[pa.Array, np.ndarray]:
    """The runs of bytes marked ``inside``, and where the pieces of each text begin.

    ``flat`` holds all texts, ``offsets`` their ``n + 1`` bounds; no piece goes
    across them.  ``cuts`` marks further bytes at which a piece begins.
    """
    if not len(flat):
        return pa.array([], pa.binary()), np.zeros(len(offsets), np.int64)
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    if cuts is not None:
        first |= cuts & inside
    begins = offsets[:-1][np.diff(offsets) > 0]
    first[begins] = inside[begins]
    at = np.flatnonzero(first)
    place = np.cumsum(inside, dtype=np.int32)
    bounds = np.append(place[at] - 1, place[-1]).astype(np.int32)
    found = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(bounds), pa.py_buffer(flat[inside])])
    return found, np.searchsorted(at, offsets)


LETTERS = byte_table([(0x41, 0x5A), (0x61, 0x7A)])
MARKS = byte_table([(ord(c), ord(c)) for c in ",.;:!?"])


def letters_meet_marks(flat: np.ndarray) -> np.ndarray:
    """The bytes where an ASCII letter follows a mark like a comma, or a mark a letter."""
    letter, mark = LETTERS[flat], MARKS[flat]
    found = np.zeros(len(flat), bool)
    found[1:] = (letter[1:] & mark[:-1]) | (mark[1:] & letter[:-1])
    return found


class Lists:
    """Integer lists by number, gathered without a loop."""

    def __init__(self) -> None:
        self._values, self._ends = array("q"), array("q", [0])

    def __len__(self) -> int:
        return len(self._ends) - 1

    def extend(self, lists: list[list[int]]) -> None:
        self._ends.extend(islice(accumulate(map(len, lists), initial=len(self._values)), 1, None))
        self._values.extend(chain.from_iterable(lists))

    def take(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lists of ``numbers`` one after another, and their lengths."""
        ends = np.frombuffer(self._ends, np.int64)
        first, sizes = ends[numbers], ends[numbers + 1] - ends[numbers]
        stops = np.cumsum(sizes)
        if not len(stops) or not stops[-1]:
            return np.zeros(0, np.int64), sizes
        return np.frombuffer(self._values, np.int64)[np.repeat(first - stops + sizes, sizes) + np.arange(stops[-1])], sizes


class KnownPieces:
    """Numbers for distinct pieces; ``learn`` gets the new ones, in the order of their numbers."""

    def __init__(self, learn: Callable[[list[bytes]], None], most: int = KNOWN_PIECES) -> None:
        self._known: dict[bytes, int] = {}
        self._learn, self._most = learn, most

    def full(self) -> bool:
        """Whether it is time to start anew, since memory is bounded."""
        return len(self._known) >= self._most

    def numbers(self, pieces: pa.Array) -> np.ndarray:
        """The number of each piece, from 0 in the order in which they were first seen."""
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        known = self._known
        found = np.fromiter(map(known.get, distinct, repeat(-1)), np.int64, len(distinct))
        unknown = np.flatnonzero(found < 0)
        if len(unknown):
            new = [distinct[i] for i in unknown.tolist()]
            found[unknown] = np.arange(len(known), len(known) + len(new))
            known.update(zip(new, found[unknown].tolist()))
            self._learn(new)
        return found[coded.indices.to_numpy()]
