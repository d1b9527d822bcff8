"""Executor-side NumPy helpers for run-length operations, hashing and compressing shuffle data."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import zstandard

# 2**64 divided by the golden ratio: an odd multiplier that mixes bits well.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to 64-bit integers. The high bits are the best mixed."""
    bits = values.view(np.uint64)
    return (bits ^ (bits >> np.uint64(29))) * _MULTIPLIER


def hash_to_block(hashes: np.ndarray, n_blocks: int) -> np.ndarray:
    """Map each unsigned 64-bit hash to the index of one of ``n_blocks`` equal hash ranges."""
    return ((hashes >> np.uint64(32)) * np.uint64(n_blocks) >> np.uint64(32)).astype(
        np.int32
    )


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any column."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the runs of equal rows."""
    starts = np.flatnonzero(is_run_start(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``start, ..., start + length - 1`` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def sum_runs(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive runs of rows with the given lengths, which may be 0."""
    sums = np.zeros((len(lengths), *values.shape[1:]), values.dtype)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(values, (np.cumsum(lengths) - lengths)[non_empty])
    return sums


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive Arrow lists with the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def pack_cells(
    columns: Sequence[np.ndarray], lengths: np.ndarray, ascending: bool = True
) -> pa.BinaryArray:
    """Compress each run of rows of 64-bit integer columns into one binary value (a cell).

    Shuffled as Spark rows, n-grams are several times the size of their text. Splitting the values
    into byte planes, and delta-encoding the first column if it is mostly ``ascending``, brings the
    shuffle size close to the entropy of the data.
    """
    starts = np.cumsum(lengths) - lengths
    table = np.stack(
        [column.astype(np.int64, copy=False) for column in columns], axis=1
    )
    if ascending:
        first_values = table[starts, 0]
        table[1:, 0] = np.diff(table[:, 0])
        table[starts, 0] = first_values
    planes = table.view(np.uint8).T
    compressor = zstandard.ZstdCompressor(level=1)

    def compress(cell: np.ndarray) -> bytes:
        # A separate zstd block gives each byte plane its own entropy coding table.
        frame = compressor.compressobj(cell.size)
        flush_mode = zstandard.COMPRESSOBJ_FLUSH_BLOCK
        chunks = cell if cell.shape[1] >= 256 else [cell]
        blocks = [
            frame.compress(chunk.tobytes()) + frame.flush(flush_mode)
            for chunk in chunks
        ]
        return b"".join(blocks) + frame.flush()

    runs = zip(starts.tolist(), lengths.tolist())
    return pa.array(
        [compress(planes[:, start : start + n]) for start, n in runs], pa.binary()
    )


def unpack_cells(
    cells: Iterable[bytes], n_columns: int, ascending: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack_cells`` into concatenated columns and per-cell row counts."""
    decompress = zstandard.ZstdDecompressor().decompress
    row_bytes = 8 * n_columns
    planes = [
        np.frombuffer(decompress(cell), np.uint8).reshape(row_bytes, -1)
        for cell in cells
    ]
    lengths = np.array([plane.shape[1] for plane in planes], np.int64)
    table = np.empty((lengths.sum(), row_bytes), np.uint8)
    if planes:
        np.concatenate(planes, axis=1, out=table.T)
    columns = np.ascontiguousarray(table.view(np.int64).T)
    if ascending:
        prefix_sums = np.cumsum(columns[0])
        starts = np.cumsum(lengths) - lengths
        columns[0] = prefix_sums - np.repeat(
            prefix_sums[starts] - columns[0][starts], lengths
        )
    return columns, lengths


def pack_cells_by_block(blocks: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per distinct ``block``, with its input rows packed in order as a ``cell``."""
    # Downcast because NumPy uses radix sort for narrow integer types.
    order = np.argsort(
        blocks.astype(np.min_scalar_type(blocks.max(initial=0))), kind="stable"
    )
    starts, lengths = find_runs(blocks[order])
    cells = pack_cells([column[order] for column in columns], lengths)
    return pa.record_batch({"block": blocks[order[starts]], "cell": cells})
