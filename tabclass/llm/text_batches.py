"""Texts of an Arrow column as flat byte arrays, and their words as 64-bit hashes.

Functions that run inside tasks use these to work on a whole batch of texts with
array operations. Batches are cut into chunks of about a quarter of a megabyte (never inside a
text), so memory stays bounded whatever the batch holds; one very long text is a
chunk of its own.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18
C_LIBRARY = ctypes.CDLL(None)
SLICE_ROWS = 512


def release_memory() -> None:
    """Give freed memory back to the system at the end of a task.

    Python workers stay alive for later stages, so an executor would otherwise hold
    what each of them once needed.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    if hasattr(C_LIBRARY, "malloc_trim"):  # only some C libraries keep freed memory, and have this
        C_LIBRARY.malloc_trim(0)


def slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The same rows in shorter arrays, so that results of a few rows are held at a time."""
    for batch in batches:
        for first in range(0, len(batch), SLICE_ROWS):
            yield batch.slice(first, SLICE_ROWS)


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (UTF-8 bytes, offsets) of consecutive texts; a null text is empty.

    ``offsets`` has one more entry than there are texts in the chunk.
    """
    if len(texts) == 0:
        return
    binary = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offset_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[binary.offset : binary.offset + len(binary) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(binary):
        fits = int(np.searchsorted(offsets, offsets[first] + chunk_bytes, side="right")) - 1
        last = min(max(first + 1, fits), len(binary))
        yield data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def byte_class(spans: list[tuple[int, int]]) -> np.ndarray:
    """A table of 256 values: 1 + the byte, A-Z lower-cased, where it belongs to a word, else 0."""
    table = np.zeros(256, np.uint64)
    for low, high in spans:
        table[low : high + 1] = np.arange(low, high + 1) + 1
    upper = np.arange(65, 91)
    table[upper] = np.where(table[upper] > 0, upper + 33, 0)
    return table


#: Words are runs of ASCII letters and digits and of any character beyond ASCII.
ALPHANUMERIC = byte_class([(48, 57), (65, 90), (97, 122), (128, 255)])
#: Words are runs of anything but ASCII white space.
NON_SPACE = byte_class([(0, 8), (14, 31), (33, 255)])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_multipliers = mix(np.arange(1, 4097, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def multipliers(count: int) -> np.ndarray:
    """Odd pseudo-random 64-bit factors, the same in every process."""
    global _multipliers
    if count > len(_multipliers):
        _multipliers = mix(np.arange(1, 2 * count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    return _multipliers


def word_hashes(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a chunk, and where each text's words begin in them.

    A word never crosses the border of a text. ``bounds`` has one more entry than
    there are texts.
    """
    values = classes[data]
    inside = values > 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    borders = offsets[:-1][offsets[:-1] < len(data)]
    begins[borders] = inside[borders]
    starts = np.flatnonzero(begins)
    bounds = np.searchsorted(starts, offsets)
    if len(starts) == 0:
        return np.zeros(0, np.uint64), bounds
    lengths = np.diff(np.append(starts, len(data)))
    position = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    factors = multipliers(int(lengths.max()))
    sums = np.add.reduceat(values[starts[0] :] * factors[position], starts - starts[0])
    return mix(sums), bounds


def window_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` consecutive words of each text, with their bounds.

    A text of fewer words, but not none, has one run: all its words.
    """
    counts = np.diff(bounds)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    run_bounds = np.concatenate([[0], np.cumsum(runs)])
    total = int(run_bounds[-1])
    if total == 0:
        return np.zeros(0, np.uint64), run_bounds
    starts = np.arange(total) + np.repeat(bounds[:-1] - run_bounds[:-1], runs)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    width = np.repeat(np.minimum(counts, size), runs)
    factors = multipliers(size)
    hashes = np.zeros(total, np.uint64)
    short = bool((width < size).any())
    for step in range(size):
        term = padded[starts + step] * factors[step]
        hashes += np.where(step < width, term, np.uint64(0)) if short else term
    return mix(hashes + width.astype(np.uint64)), run_bounds
