"""Salted joins for skewed data, where a single hot key may account for a third of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stationlake.functions.sql import add_columns
from stationlake.llm.support.phases import materialize_with_metrics

ROWS_PER_SALT = 256

# Upper bound on the number of hot keys to broadcast.
MAX_HOT_KEYS = 100_000


def salted_join(
    df: DataFrame,
    groups: DataFrame,
    join_keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` with ``groups``, which has one row per key with its row count in ``group_size``.

    The number of salt buckets per key scales with its row count, so only hot keys are replicated.
    The bucket size is at least ``1 / MAX_HOT_KEYS`` of all rows, which bounds the hot key count.
    ``salt_by`` names a column of ``df`` that varies within a group.
    """
    groups, metrics = materialize_with_metrics(groups, total="sum(group_size)")
    bucket_size = max(ROWS_PER_SALT, (metrics["total"] or 0) // MAX_HOT_KEYS + 1)
    groups = add_columns(groups, n_salts=f"(group_size - 1) DIV {bucket_size} + 1")
    hot_keys = groups.filter("n_salts > 1").select(*join_keys, "n_salts")
    salted_df = add_columns(
        df.join(hot_keys.hint("broadcast"), list(join_keys), "left"),
        salt=f"pmod(xxhash64({salt_by}), coalesce(n_salts, 1))",
    )
    replicated_groups = add_columns(groups, salt="explode(sequence(0L, n_salts - 1))")
    return (
        salted_df.drop("n_salts")
        .join(replicated_groups.drop("n_salts"), [*join_keys, "salt"], how)
        .drop("salt")
    )
