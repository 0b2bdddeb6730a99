"""Exact deduplication using Karp-Miller-Rosenberg block naming.

Texts are split into fixed-size blocks. Sorting groups identical blocks, and each group gets an
integer ID (the ``name`` column). Adjacent IDs are paired and the pairs get IDs in the same way,
until each text is reduced to a single ID. IDs come from comparing contents, so they cannot
collide; hashes are only used for partitioning. The text is shuffled once.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from stationlake.functions.sql import add_columns, named_columns, union_all
from stationlake.llm.support.crowds import MAX_HOT_KEYS, ROWS_PER_SALT, salted_join
from stationlake.llm.support.phases import materialize, materialize_with_metrics
from stationlake.llm.support.text import lower_ascii
from stationlake.scaling.joins import Lookup

BLOCK_BYTES = 4096

# Sample one in this many documents to detect skewed symbols that need salting.
_SKEW_SAMPLE_INTERVAL = 32
_MAX_SALTS = 20_000


def _split_into_blocks(docs: DataFrame, block_bytes: int, fold_case: bool) -> DataFrame:
    """Return a row per block (``symbol``) with its ``position`` and the block count (``width``)."""
    text_expr = "coalesce(text, '')"
    contents = docs.filter("doc_id IS NOT NULL").select(
        "doc_id",
        *named_columns(
            content=f"binary({lower_ascii(text_expr) if fold_case else text_expr})"
        ),
    )
    with_metadata = add_columns(
        contents,
        digest="unhex(sha2(content, 256))",
        width=f"greatest(1, ceil(length(content) / {block_bytes}))",
    )
    block_expr = f"substring(content, int(i * {block_bytes} + 1), {block_bytes})"
    return with_metadata.selectExpr(
        "doc_id",
        "digest",
        "width",
        f"posexplode(transform(sequence(0, width - 1), i -> {block_expr})) AS (position, symbol)",
    )


def _pair_adjacent_ids(symbol_ids: DataFrame) -> DataFrame:
    """Pair adjacent IDs into the next level's symbols, padding an unpaired last ID with -1."""
    left, right = (f"max(if(side = {side}, name, -1))" for side in (0, 1))
    next_level = add_columns(
        symbol_ids,
        side="position % 2",
        position="position DIV 2",
        width="(width + 1) DIV 2",
    )
    return next_level.groupBy("doc_id", "digest", "width", "position").agg(
        *named_columns(symbol=f"array({left}, {right})")
    )


def _add_partition_keys(symbols: DataFrame) -> DataFrame:
    """Add the symbol's hash as the partition key ``route``, plus a ``salt`` for hot keys."""
    hashed = add_columns(symbols, route="xxhash64(symbol)")
    n_salts = f"least(count(*) * {_SKEW_SAMPLE_INTERVAL} DIV {ROWS_PER_SALT} + 1, {_MAX_SALTS})"
    hot_keys = (
        hashed.filter(f"pmod(hash(doc_id), {_SKEW_SAMPLE_INTERVAL}) = 0")
        .groupBy("route")
        .agg(*named_columns(n_salts=n_salts))
        .filter("n_salts > 1")
        .orderBy(desc("n_salts"), "route")
        .limit(MAX_HOT_KEYS)
    )
    return add_columns(
        hashed.join(hot_keys.hint("broadcast"), "route", "left"),
        salt="pmod(xxhash64(doc_id, position), n_salts)",
    )


def _assign_symbol_ids(symbols: DataFrame) -> tuple[DataFrame, int]:
    """Assign a unique ID (``name``) to each distinct symbol, and also return the maximum width.

    A symbol's ID is the row ID of its first occurrence in the sorted partition. This depends only
    on the partition's contents, so IDs are deterministic across task retries.
    """
    partitioned = _add_partition_keys(symbols).repartition("route", "salt")
    sorted_symbols = partitioned.sortWithinPartitions("route", "salt", "symbol")
    with_row_ids = add_columns(sorted_symbols, place="monotonically_increasing_id()")
    with_symbol_ids = add_columns(
        with_row_ids, name="min(place) OVER (PARTITION BY route, salt, symbol)"
    )
    symbol_ids, metrics = materialize_with_metrics(
        with_symbol_ids.selectExpr(
            "doc_id",
            "digest",
            "width",
            "position",
            "name",
            "if(salt IS NOT NULL AND place = name, symbol, NULL) AS salted_symbol",
        ),
        widest="max(width)",
        n_salted="count(salted_symbol)",
    )
    if metrics["n_salted"]:
        symbol_ids = _merge_salted_ids(symbol_ids)
    return symbol_ids.drop("salted_symbol"), metrics["widest"] or 0


def _merge_salted_ids(symbol_ids: DataFrame) -> DataFrame:
    """Replace each salted symbol's per-salt IDs with their minimum."""
    id_mapping = symbol_ids.filter("salted_symbol IS NOT NULL").selectExpr(
        "name", "min(name) OVER (PARTITION BY salted_symbol) AS least_name"
    )
    joined = Lookup(id_mapping).attach(symbol_ids, ["name"], "left")
    return add_columns(joined, name="coalesce(least_name, name)").drop("least_name")


def assign_text_ids(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES, fold_case: bool = True
) -> DataFrame:
    """Assign a (``level``, ``name``) key that documents share if and only if their texts match.

    ``digest`` is passed through for reporting and to distinguish rows with the same ``doc_id``.
    It is not used to determine text equality.
    """
    if block_bytes < 1:
        raise ValueError("A block holds at least one byte")
    symbols = _split_into_blocks(docs, block_bytes, fold_case)
    text_ids_by_level = []
    for level in count():
        symbol_ids, max_width = _assign_symbol_ids(symbols)
        text_ids_by_level.append(
            symbol_ids.filter("width = 1").selectExpr(
                "doc_id", "digest", f"{level} AS level", "name"
            )
        )
        if max_width <= 1:
            return materialize(union_all(text_ids_by_level).distinct())
        symbols = _pair_adjacent_ids(symbol_ids.filter("width > 1"))


def find_exact_duplicates(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES, fold_case: bool = True
) -> DataFrame:
    """Group documents with identical text and mark the highest ``doc_id`` in each group as kept.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the SHA-256 ``digest`` of the
    normalized text. With ``fold_case``, the comparison ignores ASCII case.

    Null text is treated as an empty string, and rows with a null ID are dropped. Rows with the
    same ID and text count once, and an ID with several texts gets one row per text. Other columns
    are ignored, and empty input returns no rows.
    """
    key_cols = ["level", "name"]
    text_ids = assign_text_ids(docs, block_bytes, fold_case)
    duplicate_groups = (
        text_ids.groupBy(*key_cols)
        .agg(*named_columns(keep_id="max(doc_id)", group_size="count(*)"))
        .filter("group_size > 1")
    )
    return salted_join(
        text_ids, duplicate_groups, key_cols, "doc_id", "left"
    ).selectExpr(
        "doc_id",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(keep_id = doc_id, true) AS kept",
        "digest",
    )
