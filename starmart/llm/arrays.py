"""Ragged arrays and 64-bit hashes in NumPy, for the code that runs inside tasks.

A ragged array is a flat array of values and ``offsets``, one more than there are rows: row ``i``
is ``values[offsets[i]:offsets[i + 1]]``. Arrow lays out its lists and strings in the same way.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def offsets_from_lengths(lengths: np.ndarray) -> np.ndarray:
    """The offsets of rows of these lengths."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_from_row_numbers(rows: np.ndarray, row_count: int) -> np.ndarray:
    """The offsets of values whose row numbers ascend."""
    return np.searchsorted(rows, np.arange(row_count + 1))


def row_numbers(offsets: np.ndarray) -> np.ndarray:
    """The row of every value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """The sum of each row, 0 for an empty one."""
    sums = np.zeros(len(offsets) - 1, dtype)
    filled = np.flatnonzero(np.diff(offsets))
    sums[filled] = np.add.reduceat(values, offsets[filled], dtype=dtype)
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    offsets = offsets_from_lengths(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """True where any of the columns differs from its value one place earlier."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for values in columns:
        starts[1:] |= values[1:] != values[:-1]
    return starts


def count_unique(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ascending order, and how often each occurs."""
    ordered = np.sort(values)
    starts = np.flatnonzero(run_starts(ordered))
    return ordered[starts], np.diff(starts, append=len(ordered))


def count_unique_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """`tally` for pairs of non-negative 31-bit integers."""
    pairs, counts = count_unique(left.astype(np.int64) << 32 | right)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """A stable argsort of non-negative integers; a much faster plain sort where the bits allow."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    packed = keys.astype(np.int64) << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    packed &= (1 << index_bits) - 1
    return packed


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open spans as ascending spans that neither overlap nor touch."""
    starts, stops = np.sort(starts), np.sort(stops)
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > stops[:-1]
    return starts[opens], stops[np.roll(opens, -1)]


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of 64-bit integers. The constants are those of SplitMix64."""
    mixed = values.astype(np.uint64)
    mixed += 0x9E3779B97F4A7C15
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For each position of some bytes, the 8 bytes from there on as a little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def as_contiguous_array(column: ArrowColumn) -> pa.Array:
    """A column in one piece."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def from_binaries(
    column: ArrowColumn, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """A column of strings or bytes as a ragged array. A null is an empty row."""
    cells = as_contiguous_array(pc.fill_null(column.cast(pa.large_binary()), b""))
    if not len(cells):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = cells.buffers()
    offsets = np.frombuffer(offsets, np.int64)[cells.offset :][: len(cells) + 1]
    values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_binaries(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A ragged array as a column of bytes. The values may be the rows of a matrix."""
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [
        offsets.astype(np.int64) * row_bytes,
        np.ascontiguousarray(values).reshape(-1),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def from_lists(column: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """A column of lists of numbers, none of them null, as a ragged array."""
    lists = as_contiguous_array(column)
    return lists.flatten().to_numpy(), offsets_from_lengths(
        lists.value_lengths().to_numpy()
    )


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """A ragged array as a column of lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_structs(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Equally long arrays as one column of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
