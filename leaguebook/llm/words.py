"""Word and word-run hashes of Arrow text columns, computed with array operations.

Words are runs of characters other than blank, tab, line feed, vertical tab,
form feed and carriage return; A-Z count as a-z. Hashes are 64 bits wide and
the same on every machine.
"""

from __future__ import annotations

import contextlib
import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_U64 = (1 << 64) - 1

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_IS_PUNCTUATION = np.array([not chr(b).isalnum() and b < 128 for b in range(256)])
_LOWER = np.arange(1, 257, dtype=np.uint64)  # one above the byte, so that no byte counts as nothing
_LOWER[65:91] += np.uint64(32)

_powers: dict[str, np.ndarray] = {}


def power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for ``size`` positions."""
    if not _powers or len(_powers["up"]) < size:
        size = max(size, 2 * PIECE_BYTES)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def return_memory() -> None:
    """Give freed memory back to the system at the end of a task.

    Spark keeps its Python workers, which would hold it through all later tasks.
    """
    _powers.clear()
    with contextlib.suppress(AttributeError, OSError, TypeError):  # only glibc has this call
        ctypes.CDLL(None).malloc_trim(0)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_slices(batch: pa.RecordBatch, column: str = "text",
                max_bytes: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``max_bytes`` of text; a longer text is a slice of its own."""
    _, bounds = utf8(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(bounds, bounds[start] + max_bytes, side="right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts in one array, and the offset of each text and of the end."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def _pause(data: np.ndarray, bounds: np.ndarray, at: int, gaps: np.ndarray) -> int:
    """The first position from ``at`` on where no word goes on."""
    limit = int(bounds[np.searchsorted(bounds, at)])
    while at < limit:
        spaces = np.flatnonzero(gaps[data[at:min(at + 4096, limit)]])
        if spaces.size:
            return at + int(spaces[0])
        at = min(at + 4096, limit)
    return limit


def word_hashes(texts: pa.Array, plain: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in text order, and the offset of each text's first word (and the end).

    NULL and empty texts have no words. ``plain`` also folds the case of
    letters beyond A-Z and lets ASCII punctuation end a word.
    """
    gaps = _IS_PUNCTUATION if plain else _IS_SPACE
    data, bounds = utf8(pc.utf8_lower(texts) if plain else texts)
    found, first_words = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    at = 0
    while at < len(data):
        end = _pause(data, bounds, min(at + PIECE_BYTES, len(data)), gaps)
        piece = data[at:end]
        wordy = np.ones(len(piece) + 2, dtype=bool)
        wordy[0] = wordy[-1] = False
        np.logical_not(gaps[piece], out=wordy[1:-1])
        starts = wordy[1:-1] & ~wordy[:-2]
        ends = wordy[1:-1] & ~wordy[2:]
        inner = bounds[np.searchsorted(bounds, at, side="right"):np.searchsorted(bounds, end)] - at
        starts[inner] = wordy[inner + 1]
        ends[inner - 1] = wordy[inner]
        up, down = power_tables(len(piece) + 1)
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(_LOWER[piece] * up[:len(piece)], out=sums[1:])
        first, last = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        found.append(mix((sums[last] - sums[first]) * down[first]))
        first_words.append(first + at)
        at = end
    return np.concatenate(found), np.searchsorted(np.concatenate(first_words), bounds)


def segment_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash of each segment of ``data`` from one start to the next; case counts."""
    up, down = power_tables(len(data) + 1)
    return mix(np.add.reduceat((data + np.uint64(1)) * up[:len(data)], starts) * down[starts])


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words; of the whole sequence if it is shorter, none if empty."""
    width = min(width, len(words))
    if not width:
        return words[:0]
    total = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + words[k:len(words) - width + 1 + k]
    return mix(total + np.uint64(width))
