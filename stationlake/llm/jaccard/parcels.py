"""Pack many small records into one row of arrays per destination for shuffling."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from stationlake.llm.support.batches import to_list_array


def pack_by_destination(
    destination: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Return one row per distinct ``destination``, with each column's values collected in a list."""
    sort_keys = destination.astype(np.min_scalar_type(destination.max(initial=0)))
    order = np.argsort(sort_keys, kind="stable")
    sorted_destinations = destination[order].astype(np.int64)
    starts = np.flatnonzero(np.diff(sorted_destinations, prepend=-1))
    offsets = np.append(starts, len(order))
    list_columns = {
        name: to_list_array(values[order], offsets) for name, values in columns.items()
    }
    return pa.record_batch({"destination": sorted_destinations[starts], **list_columns})


def unpack_columns(packed: pa.Table, *names: str) -> list[np.ndarray]:
    """Flatten each named list column into a single NumPy array."""
    return [
        packed[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        for name in names
    ]
