"""Helpers for processing text in Arrow batches and packing numeric arrays for shuffles."""

from collections.abc import Callable, Iterator, Sequence
from math import isqrt, prod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh3_64_intdigest

from eventlake.llm.columns import ColumnOrName, null_to_empty

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_WORD_BYTES = 32


def encode_utf8(text: ColumnOrName) -> Column:
    """Cast text to binary (empty for null) so that even malformed UTF-8 can be passed to Python."""
    return null_to_empty(text).cast("binary")


def values(array: pa.Array) -> Iterator:
    """Lazily convert an Arrow array to Python values to avoid holding a copy of the batch."""
    return (scalar.as_py() for scalar in array)


def apply_batch_udf(func: Callable, return_type: str, *columns: Column) -> Column:
    """Apply ``func`` to each row of ``columns`` in an Arrow UDF. ``return_type`` is DDL."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*arrays: pa.Array) -> pa.Array:
        return pa.array(list(map(func, *map(values, arrays))), arrow_type)

    return arrow_udf(process_batch, spark_type)(*columns)


def hashed_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit word hashes for ``texts`` and the word count of each text.

    Words are split on ASCII whitespace, and A-Z are lowercased. Hashing is vectorized, eight bytes
    at a time, to avoid allocating an object per word. Only unusually long words are hashed singly.
    """
    data = b" ".join([b"", *texts, b" " * 8]).lower()
    byte_values = np.frombuffer(data, np.uint8)
    is_space = (byte_values == 32) | (byte_values - np.uint8(9) < 5)
    word_bounds = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = word_bounds[::2]
    lengths = word_bounds[1::2] - word_bounds[::2]

    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    hashes = _mix_bits(lengths.astype(np.uint64))
    remaining = slice(None)
    for offset in range(0, _SHORT_WORD_BYTES, 8):
        chunk = uint64_view[starts[remaining] + offset]
        chunk &= _BYTE_MASKS.take(lengths[remaining] - offset, mode="clip")
        hashes[remaining] = _mix_bits(_mix_bits(hashes[remaining] ^ chunk))
        remaining = np.flatnonzero(lengths > offset + 8)
    spans = zip(starts[remaining].tolist(), lengths[remaining].tolist())
    hashes[remaining] = np.fromiter(
        (xxh3_64_intdigest(data[i : i + n]) for i, n in spans), np.uint64
    )

    text_bounds = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return hashes.view(np.int64), np.diff(np.searchsorted(starts, text_bounds))


def _mix_bits(bits: np.ndarray) -> np.ndarray:
    bits *= _HASH_MULTIPLIER
    bits ^= bits >> 32
    return bits


def block_size(total_words: int) -> int:
    """Return the number of words a task should count per block, at about 100 bytes of memory each.

    Each block sends one packed row per bucket, and there are as many buckets as blocks. Block size
    scales with the square root of the corpus size so packed rows don't shrink to one value each.
    """
    return min(max(10 * isqrt(total_words), 500_000), 8_000_000)


def lookup_indices(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``table``, or -1 if it is missing."""
    indices = pc.index_in(pa.array(keys), value_set=pa.array(table))
    return indices.fill_null(-1).to_numpy().astype(np.int64)


def pack_groups(name: str, group_keys: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Pack each run of equal ``group_keys`` into one row, with each column's values as a list.

    Shuffling packed rows is much cheaper than shuffling one row per value.
    """
    starts = np.flatnonzero(np.diff(group_keys, prepend=group_keys[:1] - 1))
    offsets = pa.array(np.append(starts, len(group_keys)), pa.int32())
    list_columns = {
        key: pa.ListArray.from_arrays(offsets, data) for key, data in columns.items()
    }
    return pa.table({name: group_keys[starts], **list_columns})


def flatten_list_column(table: pa.Table, name: str) -> np.ndarray:
    """Flatten a list column into a single NumPy array."""
    return pc.list_flatten(table[name]).to_numpy()


def repeat_per_element(table: pa.Table, name: str, along: str) -> np.ndarray:
    """Repeat each row's ``name`` value once per element of the list column ``along``."""
    return np.repeat(
        table[name].to_numpy(), pc.list_value_length(table[along]).to_numpy()
    )


def to_binary_array(items: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode each slice of ``items`` between consecutive ``bounds`` as one binary value.

    Spark copies a binary value in bulk, whereas it converts a list element by element.
    """
    offsets = (bounds * items.itemsize * prod(items.shape[1:])).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(items.ravel().view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def from_binary_column(table: pa.Table, name: str, dtype: DTypeLike) -> np.ndarray:
    """Decode a binary column into a single NumPy array of ``dtype``."""
    return np.frombuffer(b"".join(table[name].to_pylist()), dtype)
