"""Helpers for tasks that work on Arrow batches of text with NumPy.

A list of variable-length items is held as flat values and *offsets*: item ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text is worked on in slices of about this size, so that the arrays derived from it stay in cache.
SLICE_BYTES = 1 << 17
_LARGE_BLOCK_BYTES = 16 << 20

# Odd multipliers with well-mixed bits: 2**64 over the golden ratio, and those of SplitMix64.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_PUNCTUATION_TO_SPACE = bytes(
    n if n > 127 or chr(n).isalnum() else ord(" ") for n in range(256)
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of items with these lengths."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All indexes from each start on, as many as its length says, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes and offsets of texts, none of which may be null."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of :func:`text_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Flat values and their offsets as an Arrow array of lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into runs whose sizes add up to about ``limit``, or to one larger item."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return map(slice, starts.tolist(), [*starts[1:].tolist(), len(sizes)])


def split_by_similar_length(
    lengths: np.ndarray, parts: int, limit: int, most_items: int
) -> Iterator[slice]:
    """Cut sorted lengths into runs of up to about ``limit`` that differ by one part in so many."""
    offsets, first = lengths_to_offsets(lengths), 0
    while first < len(lengths):
        alike = np.searchsorted(lengths, lengths[first] + lengths[first] // parts + 4)
        left = offsets[-1] - offsets[first]
        even_share = -(-left // -(-left // limit))
        end = min(
            alike,
            np.searchsorted(offsets, offsets[first] + even_share),
            first + most_items,
        )
        yield slice(first, int(end))
        first = int(end)


def split_by_text_bytes(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Runs of whole texts with about ``limit`` bytes each."""
    # Having freed one large block, glibc reuses smaller ones instead of mapping each afresh.
    np.empty(_LARGE_BLOCK_BYTES, np.uint8)
    return split_by_size(pc.binary_length(texts).to_numpy(), limit)


def rebatch_by_text_bytes(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows, in batches with about ``limit`` bytes in their ``text`` column."""
    for batch in batches:
        for span in split_by_text_bytes(batch["text"], limit):
            yield batch[span]


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at least this many, but for the last."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Cut batches that are sorted by ``key`` anew, so that none ends inside a group."""
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_start = int(np.searchsorted(keys, keys[-1]))
        if last_start or (held and held[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*held, batch[:last_start]])
            held = []
        held.append(batch[last_start:])
    if held:
        yield pa.concat_batches(held)


def iter_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """One batch per value of ``key``, from batches that are sorted by it."""
    for batch in align_batches_to_groups(batches, key):
        starts = np.unique(batch[key].to_numpy(), return_index=True)[1].tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch[start:end]


def find_runs(
    inside: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The starts and lengths of the runs of marked bytes, and the offsets of each text's runs."""
    joined = np.zeros(len(inside) + 1, bool)
    np.logical_and(inside[:-1], inside[1:], out=joined[1:-1])
    joined[offsets] = False
    starts = np.flatnonzero(inside & ~joined[:-1])
    lengths = np.flatnonzero(inside & ~joined[1:]) + 1 - starts
    return starts, lengths, np.searchsorted(starts, offsets)


def normalise_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of texts in lower case, with a space for all but letters and digits.

    Every character beyond ASCII counts as a letter.
    """
    data, offsets = text_bytes(pc.utf8_lower(texts))
    return (
        np.frombuffer(data.tobytes().translate(_PUNCTUATION_TO_SPACE), np.uint8),
        offsets,
    )


def prefix_as_uint64(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """The up to eight first bytes of each span as a number."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return windows[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of all bytes of each span."""
    hashes = mix64(
        prefix_as_uint64(data, starts, lengths)
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    longer = np.flatnonzero(lengths > 8)
    counts = (lengths[longer] - 1) // 8
    skipped = 8 * concat_ranges(np.ones_like(counts), counts)
    owner = np.repeat(longer, counts)
    pieces = prefix_as_uint64(data, starts[owner] + skipped, lengths[owner] - skipped)
    placed = mix64(mix64(pieces) - skipped.astype(np.uint64) * GOLDEN_RATIO_64)
    hashes[longer] += np.add.reduceat(placed, lengths_to_offsets(counts)[:-1])
    return hashes


def iter_lists(lists: pa.Array) -> Iterator[np.ndarray]:
    """The values of each list of numbers, without copying them; none for a null list."""
    values = lists.flatten().to_numpy()
    bounds = lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    ).tolist()
    return (values[start:end] for start, end in zip(bounds, bounds[1:]))
