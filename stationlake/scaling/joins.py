"""Join utilities that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from stationlake.functions.sql import add_columns, named_columns
from stationlake.scaling.checkpoints import freeze_and_measure
from stationlake.scaling.parallelism import estimate_size_bytes

BROADCAST_BYTES = 64 * 1024 * 1024
SALTS = 16

LARGE_SCAN_BYTES = 1024 * 1024 * 1024
MAX_PUSHED_KEYS = 20_000
MAX_PUSHED_RANGES = 128


def _estimate_field_bytes(field: StructField) -> str:
    """Return a SQL expression for a conservative upper bound on a value's size in memory."""
    if isinstance(field.dataType, StringType):
        return f"16 + coalesce(octet_length(`{field.name}`), 0)"
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return f"32 + 8L * coalesce(octet_length(string(`{field.name}`)), 0)"
    return "8"


class Lookup:
    """The smaller side of a join, such as a table with one row per station or per file.

    These tables grow with the network, and Spark's size estimates for them are unreliable. The
    lookup is therefore checkpointed and measured. It is broadcast if small enough, and otherwise
    uses a sort-merge join, where salting and adaptive skew handling split the hot keys.
    """

    def __init__(self, df: DataFrame, **aggregates: str) -> None:
        """Checkpoint ``df``, storing ``aggregates`` computed in the same pass in ``measured``."""
        row_bytes_expr = " + ".join(map(_estimate_field_bytes, df.schema.fields))
        self.rows, self.measured = freeze_and_measure(
            df, n_bytes=f"sum(32L + {row_bytes_expr})", **aggregates
        )
        self.max_bytes: int = self.measured["n_bytes"] or 0

    @property
    def is_small(self) -> bool:
        """Whether the lookup is small enough to broadcast, avoiding a shuffle."""
        return self.max_bytes <= BROADCAST_BYTES

    def attach(
        self,
        facts: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        salt_by: str | None = None,
    ) -> DataFrame:
        """Join ``facts``, the left side, with this lookup.

        ``salt_by`` names a column of ``facts`` that varies within a join key. Omit it if the
        number of rows per key is already bounded.
        """
        if self.is_small:
            return facts.join(self.rows.hint("broadcast"), list(on), how)
        if salt_by is None:
            return facts.join(self.rows.hint("merge"), list(on), how)
        salted_facts = add_columns(facts, salt=f"pmod(hash({salt_by}), {SALTS})")
        salted_lookup = add_columns(
            self.rows, salt=f"explode(sequence(0, {SALTS - 1}))"
        )
        return salted_facts.join(salted_lookup.hint("merge"), [*on, "salt"], how).drop(
            "salt"
        )


def in_any_range(column: str, ranges: Sequence[tuple[Column, Column]]) -> Column:
    """Build a pushdown-compatible predicate testing whether a column is in any inclusive range."""
    if len(ranges) == 1:
        return col(column).between(*ranges[0])
    mid = len(ranges) // 2
    return in_any_range(column, ranges[:mid]) | in_any_range(column, ranges[mid:])


def prune_scan(df: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """Push the join keys in ``wanted`` down to the scan of a large table before a join.

    A join alone scans the whole table, whereas predicate pushdown can skip files and row groups.
    Small key sets are pushed as an IN list, and larger ones as a bounded set of covering ranges.
    The result may still contain other keys, and small tables are returned unfiltered.
    """
    if estimate_size_bytes(df) < LARGE_SCAN_BYTES:
        return df
    keys, metrics = freeze_and_measure(
        wanted.select(key).dropna().distinct(), n="count(*)"
    )
    if metrics["n"] <= MAX_PUSHED_KEYS:
        return df.filter(col(key).isin([row[key] for row in keys.collect()]))
    ranges = (
        keys.repartitionByRange(MAX_PUSHED_RANGES, key)
        .groupBy(spark_partition_id())
        .agg(F.min(key), F.max(key))
        .collect()
    )
    return df.filter(
        in_any_range(key, [(lit(low), lit(high)) for _, low, high in ranges])
    )


def keep_first_source(
    df: DataFrame, key: Sequence[str], source: Sequence[str], existing_keys: DataFrame
) -> DataFrame:
    """For each key not in ``existing_keys``, keep all its rows with the minimum ``source``.

    A ranking window would send every duplicate of a key to one task. Here duplicates are partially
    aggregated before the shuffle, and the semi join is partitioned by both key and source.
    """
    first_sources = (
        df.groupBy(*key)
        .agg(*named_columns(first_source=f"min(struct({', '.join(source)}))"))
        .join(existing_keys.select(*key).distinct(), list(key), "left_anti")
        .select(*key, "first_source.*")
    )
    return df.join(first_sources, [*key, *source], "left_semi")
