"""Order-dependent operations on files and series that may be too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame

from stationlake.functions.sql import add_columns, named_columns
from stationlake.scaling.checkpoints import freeze
from stationlake.scaling.joins import Lookup

CHUNK_ROWS = 1 << 17

# A page must fit in one bigint bitmask, with one bit per position.
ROWS_PER_PAGE = 60

# monotonically_increasing_id() stores the row index in these low bits and the partition ID above.
_ROW_BITS = 33


def split_into_chunks(df: DataFrame, position: str, look_ahead: int) -> DataFrame:
    """Split numbered rows into chunks so that a window can be partitioned by file and ``chunk``.

    Each chunk overlaps the next by ``look_ahead`` rows, and these copies have ``is_own`` set to
    false. Filter on ``is_own`` after applying the window to drop them.
    """
    chunk_size = max(CHUNK_ROWS, look_ahead)
    chunk_id = f"{position} DIV {chunk_size}"
    is_overlap = (
        f"{position} >= {chunk_size} AND {position} % {chunk_size} < {look_ahead}"
    )
    chunk_ids = f"explode(if({is_overlap}, array({chunk_id}, {chunk_id} - 1), array({chunk_id})))"
    return add_columns(add_columns(df, chunk=chunk_ids), is_own=f"chunk = {chunk_id}")


def _set_bit_indexes(mask: str) -> str:
    """Return SQL for the indexes of a mask's set bits, with a fast path for the usual single bit."""
    all_indexes = (
        f"filter(sequence(0, {ROWS_PER_PAGE - 1}), bit -> bit_get({mask}, bit) = 1)"
    )
    return f"if(bit_count({mask}) = 1, array(bit_count({mask} - 1)), {all_indexes})"


def find_consecutive_ranges(
    df: DataFrame, group: Sequence[str], position: str, **aggregates: str
) -> DataFrame:
    """Collapse each group's positions into consecutive ``first`` to ``last`` ranges without a sort.

    Positions are aggregated into per-page bitmasks before the shuffle, so a range never crosses a
    page boundary. Any ``aggregates`` are computed over all of the group's rows in that page.
    """
    starts = _set_bit_indexes("(present & ~shiftleft(present, 1))")
    ends = _set_bit_indexes("(present & ~shiftright(present, 1))")
    return (
        df.groupBy(
            *group, *named_columns(page=f"{position} - {position} % {ROWS_PER_PAGE}")
        )
        .agg(
            *named_columns(
                present=f"bit_or(shiftleft(1L, int({position} % {ROWS_PER_PAGE})))",
                **aggregates,
            )
        )
        .selectExpr("*", f"inline(arrays_zip({starts}, {ends})) AS (first, last)")
        .selectExpr(*group, *aggregates, "page + first AS first", "page + last AS last")
    )


def renumber(
    df: DataFrame, group: Sequence[str], position: str, largest_group: int | None = None
) -> DataFrame:
    """Renumber filtered rows without gaps. ``position`` must be unique within each group.

    Adds a 1-based ``ordinal``, ordered by ``position``, and ``group_size``. Rows are numbered per
    chunk, so only a group's chunk counts are shuffled to a single task. Chunking is skipped if
    ``largest_group`` is known to fit in one chunk.
    """
    keys = ", ".join(group)
    if largest_group is not None and largest_group <= CHUNK_ROWS:
        window_spec = f"PARTITION BY {keys} ORDER BY {position}"
        unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        return add_columns(
            df,
            ordinal=f"row_number() OVER ({window_spec})",
            group_size=f"count(*) OVER ({window_spec} {unbounded_frame})",
        )
    chunked = add_columns(df, chunk=f"{position} DIV {CHUNK_ROWS}")
    offsets = (
        chunked.groupBy(*group, "chunk")
        .agg(*named_columns(n="count(*)"))
        .selectExpr(
            *group,
            "chunk",
            f"sum(n) OVER (PARTITION BY {keys} ORDER BY chunk) - n AS rows_before",
            f"sum(n) OVER (PARTITION BY {keys}) AS group_size",
        )
    )
    chunk_row_number = (
        f"row_number() OVER (PARTITION BY {keys}, chunk ORDER BY {position})"
    )
    with_offsets = chunked.join(offsets, [*group, "chunk"])
    return add_columns(with_offsets, ordinal=f"rows_before + {chunk_row_number}").drop(
        "chunk", "rows_before"
    )


def number_rows(
    df: DataFrame,
    order_by: Sequence[str | Column],
    name: str,
    group: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number column ``name`` in the given order, restarting for each group.

    A distributed sort lets large groups span tasks. Row numbers are derived from each row's index
    in its partition plus the sizes of the preceding partitions. Group keys must not be null.
    """
    ordered = df.repartitionByRange(*group, *order_by).sortWithinPartitions(
        *group, *order_by
    )
    with_ids = freeze(add_columns(ordered, tag="monotonically_increasing_id()"))
    partition_id = f"int(shiftright(tag, {_ROW_BITS}))"
    row_index = f"(tag & {(1 << _ROW_BITS) - 1})"
    sizes = dict(with_ids.groupBy(*named_columns(part=partition_id)).count().collect())
    starts = accumulate(
        (sizes.get(part, 0) for part in range(max(sizes, default=0))), initial=1
    )
    row_number = f"array({', '.join(f'{start}L' for start in starts)})[{partition_id}] + {row_index}"
    numbered = add_columns(with_ids, **{name: row_number}).drop("tag")
    if not group:
        return numbered
    offsets = Lookup(
        numbered.groupBy(*group).agg(*named_columns(rows_before=f"min({name}) - 1"))
    )
    with_offsets = offsets.attach(numbered, group, salt_by=name)
    return add_columns(with_offsets, **{name: f"{name} - rows_before"}).drop(
        "rows_before"
    )
