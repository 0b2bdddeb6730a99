"""Bounded-size sampling for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lit, pmod, xxhash64

_HASH_RANGE = 1 << 62


def bounded_sample(df: DataFrame, n_rows: int, seed: int = 0) -> list[Row]:
    """Collect up to ``n_rows`` distinct rows, sampled and ordered by content hash.

    Rows are prefiltered on the hash so that only a small multiple of ``n_rows`` is shuffled.
    """
    row_hash = pmod(xxhash64(lit(seed), *df.columns), lit(_HASH_RANGE))
    fraction = min(1, (2 * n_rows + 100) / max(df.count(), 1))
    return (
        df.filter(row_hash < int(fraction * _HASH_RANGE))
        .distinct()
        .orderBy(row_hash)
        .take(n_rows)
    )
