"""NumPy and Arrow helpers for the work that operators do inside a task."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 * 1024 * 1024
WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LOWERCASE_TABLE = bytes(range(256)).lower()


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut batches into blocks of whole rows with about ``block_bytes`` of binary ``text``, and list those texts."""
    for batch in batches:
        sizes = np.diff(get_offsets(batch["text"]))
        starts = find_run_starts((np.cumsum(sizes) - sizes) // block_bytes)
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            block = batch.slice(start, end - start)
            yield block, block["text"].to_pylist()


def split_words(
    texts: Sequence[bytes], separators: bytes, lower: bool
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of the texts, dictionary-encoded, and ``bounds``: text i has words ``bounds[i]:bounds[i + 1]``.

    A word is a run of bytes that are not ``separators``. With ``lower``, A to Z become a to z.
    """
    joined = separators[:1].join([b"", *texts, b""])
    inside = np.frombuffer(
        joined.translate(bytes(code not in separators for code in range(256))), bool
    )
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    letters = joined.translate(_LOWERCASE_TABLE if lower else None, separators)
    words = to_binary_array(letters, sizes_to_offsets(ends - starts))
    return words.dictionary_encode(), np.searchsorted(
        starts, sizes_to_offsets([len(text) + 1 for text in texts])
    )


def to_binary_array(data: bytes | np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """The bytes of ``data`` between each two consecutive ``bounds``, without copying them."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def get_offsets(values: pa.Array) -> np.ndarray:
    """Where the values of a binary array start in its data buffer, and where the last one ends."""
    kind = np.int64 if pa.types.is_large_binary(values.type) else np.int32
    return np.frombuffer(values.buffers()[1], kind, values.offset + len(values) + 1)[
        values.offset :
    ]


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where consecutive stretches of these sizes start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions at which any column differs from the position before, the first included."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def stable_argsort(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions by value and then by position, and where each distinct value starts among them.

    Two vectorised sorts take a fraction of the time of NumPy's stable one.
    """
    order = values.argsort()
    starts = find_run_starts(values[order])
    order |= np.repeat(starts << 32, np.diff(starts, append=len(order)))
    order.sort()
    return order & 0xFFFFFFFF, starts


def spread(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """List the ranges ``starts[i]:starts[i] + sizes[i]``: for each of their values its i, and the value."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(len(owner)) + (starts - sizes_to_offsets(sizes)[:-1])[owner]


def splitmix64(values: np.ndarray, seed: int) -> np.ndarray:
    """Scramble uint64 values with the SplitMix64 finaliser, differently for each seed."""
    values = values + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= factor
    return values ^ (values >> 31)


def sliding_window_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values, in logarithmically many passes."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values
