"""Rebatch Arrow data within a task, and pack small records into fewer shuffle rows."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from milepost.llm.arrays import chunk_slices, run_bounds
from milepost.llm.text import TextBatch

# Process text in chunks small enough for the temporary arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 18
_ROW_BYTES = 64


def text_chunk_slices(
    texts: pa.Array | pa.ChunkedArray, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Split a text column into slices of about ``chunk_bytes``. A slice's last text may take it over that size."""
    return chunk_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, chunk_bytes
    )


def columns(table: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Return the named columns as NumPy arrays."""
    return [table[name].to_numpy(zero_copy_only=False) for name in names]


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rebatch input sorted by ``key`` so that no group spans batches. The caller must bound the group size."""
    pending = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending, batch])
        last_group_start = run_bounds(table[key].to_numpy())[-2]
        if last_group_start:
            yield table[:last_group_start]
        pending = table[last_group_start:].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def pack_records(address: np.ndarray, **fields: np.ndarray) -> pa.Table:
    """Pack records into one row per ``address``, storing each field's values in order in a binary column.

    Packing amortizes the per-row shuffle overhead, which is far larger than a record of a few bytes.
    """
    order = np.argsort(
        address.astype(np.min_scalar_type(address.max(initial=0))), kind="stable"
    )
    bounds = run_bounds(address[order])
    packed_columns = {
        name: TextBatch(
            values[order].view(np.uint8), bounds * values.itemsize
        ).to_arrow()
        for name, values in fields.items()
    }
    return pa.table(
        {"address": address[order[bounds[:-1]]].astype(np.int64), **packed_columns}
    )


def unpack_field(packed: pa.Table, field: str, dtype: type | str) -> np.ndarray:
    """Unpack one field from all packed rows into a flat array."""
    return TextBatch.of(packed[field]).data.view(dtype)
