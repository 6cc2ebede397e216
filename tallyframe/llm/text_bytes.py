"""Text columns as flat byte arrays, for numpy code inside ``mapInArrow``.

Arrow already stores a string column as one run of UTF-8 bytes with row
offsets. ``pieces`` hands that run out in parts of about a megabyte (always
whole rows), so counts over all bytes, words or lines of many documents are a
few array operations instead of a Python loop per row, and memory stays
bounded by the part size or the longest single text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20

#: Space, tab, line feed, vertical tab, form feed and carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_ROOT = np.uint64(0x9E3779B97F4A7C15)
_ROOT_INVERSE = np.uint64(pow(int(_ROOT), -1, 1 << 64))
_powers: dict[str, np.ndarray] = {}


@dataclass
class Piece:
    """Rows ``first`` to ``first + len(starts) - 1`` of a column as bytes; row k is ``data[starts[k]:ends[k]]``."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)


def pieces(column: pa.Array, size: int = PIECE_BYTES) -> Iterator[Piece]:
    """The column's texts in row order; a null counts as an empty text."""
    if column.null_count:
        column = pc.fill_null(column, "")
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    bounds = bounds.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, "right")) - 1)
        own = bounds[row : stop + 1]
        yield Piece(row, data[own[0] : own[-1]], own[:-1] - own[0], own[1:] - own[0])
        row = stop


def released(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches, with memory of earlier ones handed back to the system, as Spark keeps its Python processes for later stages."""
    for batch in batches:
        yield batch
        del batch
        pa.default_memory_pool().release_unused()


def sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Sum of ``values[starts[k]:ends[k]]`` for consecutive ranges that cover the array; empty ranges give zero."""
    out = np.zeros((len(starts), *values.shape[1:]), dtype)
    full = ends > starts
    if full.any():
        out[full] = np.add.reduceat(values, starts[full], axis=0, dtype=dtype)
    return out


def words(piece: Piece, space: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and each row's first word (with the word count last).

    A word is a run of bytes that ``space`` does not mark, by default all but space and the controls 9 to 13; it never crosses rows.
    """
    n = len(piece.data)
    solid = ~space[piece.data]
    begin, stop = solid.copy(), solid.copy()
    begin[1:] &= ~solid[:-1]
    stop[:-1] &= ~solid[1:]
    full = piece.ends > piece.starts
    first, last = piece.starts[full], piece.ends[full] - 1
    begin[first], stop[last] = solid[first], solid[last]
    at = np.flatnonzero(begin)
    return at, np.flatnonzero(stop) + 1, np.searchsorted(at, np.append(piece.starts, n))


def _power(name: str, root: np.uint64, n: int) -> np.ndarray:
    if name not in _powers or len(_powers[name]) < n:
        steps = np.full(max(n, PIECE_BYTES + 1), root, np.uint64)
        steps[0] = 1
        _powers[name] = np.cumprod(steps)
    return _powers[name][:n]


def running_hash(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``range_hash`` gives the hash of any byte range."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power("up", _ROOT, len(data)), out=total[1:])
    return total


def range_hash(total: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit polynomial hash of every ``data[starts[k]:ends[k]]``; equal bytes give equal hashes anywhere."""
    return mix((total[ends] - total[starts]) * _power("down", _ROOT_INVERSE, len(total))[starts])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xA0761D6478BD642F)
    x ^= x >> np.uint64(32)
    return x


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two masks: keys that occur at least twice, and keys equal to an earlier one."""
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    if len(keys) > 1:
        same[1:-1] = keys[order[1:]] == keys[order[:-1]]
    twice, again = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order] = same[:-1]
    twice[order] = same[:-1] | same[1:]
    return twice, again


def map_text(
    text: str | Callable[[pa.RecordBatch], pa.Array], keep: list[str], fields: pa.Schema, measure: Callable[[Piece], dict[str, np.ndarray]]
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A ``mapInArrow`` function: the columns ``keep`` as they are, then ``fields`` as ``measure`` returns them.

    ``text`` is the text column's name, or a function that takes the texts from a batch. Rows
    are handed back piece by piece, so no second copy of a large batch is ever held.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            for piece in pieces(batch.column(text) if isinstance(text, str) else text(batch)):
                found, own = measure(piece), batch.slice(piece.first, len(piece))
                new = [pa.array(found[x.name], type=x.type) for x in fields]
                yield pa.RecordBatch.from_arrays([own.column(c) for c in keep] + new, names=[*keep, *fields.names])

    return run
