"""Shared executor-side helpers for size-bounded Arrow batches and dictionary-encoded words."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BATCH_BYTES = 2 * 2**20
# Per-row overhead added to the text size, so that batches of empty texts are also bounded.
ROW_BYTES = 256

Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, ending each batch at the row where ``column`` plus per-row overhead reaches ``size`` bytes."""
    pending, threshold = [], size
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch[column]).to_numpy() + ROW_BYTES, dtype=np.int64
        )
        start = 0
        while (stop := int(np.searchsorted(cumulative_bytes, threshold)) + 1) <= len(
            batch
        ):
            yield pa.concat_batches([*pending, batch[start:stop]])
            pending = []
            threshold = cumulative_bytes[stop - 1] + size
            start = stop
        if start < len(batch):
            pending.append(batch[start:])
        threshold -= cumulative_bytes[-1] if len(batch) else 0
    if pending:
        yield pa.concat_batches(pending)
    # Spark reuses Python workers, so release this task's memory before the worker goes idle.
    pa.default_memory_pool().release_unused()


def with_memory_release(task: Task) -> Task:
    """Wrap a task so that memory freed by Arrow and NumPy is returned to the OS when it finishes."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return wrapper


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that holds them all."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous data buffer of a string array and the offsets of its strings."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the token ids between consecutive offsets into binary values of little-endian unsigned 32-bit integers."""
    buffers = [
        None,
        pa.py_buffer(4 * offsets),
        pa.py_buffer(ids.astype("<u4", copy=False)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.cast(pa.binary()).to_numpy(False)),
        np.uint64,
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts, so that each distinct word is processed only once."""

    vocabulary: pa.Array
    # The vocabulary index of every word, in order, flattened across all texts.
    codes: np.ndarray
    # The number of words in each text.
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace."""
        trimmed = pc.ascii_trim_whitespace(texts)
        words = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = words.flatten().dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            words.value_lengths().fill_null(0).to_numpy(),
        )

    def rows(self) -> np.ndarray:
        """Return the row index of the source text for each entry in ``codes``."""
        return np.repeat(np.arange(len(self.counts)), self.counts)
