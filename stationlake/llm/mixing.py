"""Mix sources to target weights using pivotal sampling (Deville and Tillé 1998).

A source's target sets the expected number of copies of each of its documents. At a rate of 1.3,
every document is included once, plus a second time with probability 0.3. The probabilities are
rounded jointly: each pivotal step transfers word-weighted probability mass between two documents
until one has probability 0 or 1. This preserves each document's expectation and the source's
total, so a source deviates from its target by less than one document.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from stationlake.functions.sql import add_columns, let, named_columns, union_all
from stationlake.llm.support.phases import materialize, materialize_with_metrics
from stationlake.llm.support.text import word_count
from stationlake.scaling.joins import Lookup
from stationlake.scaling.ordering import number_rows

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]

# Approximate number of documents per node of the reduction tree.
FAN_IN = 128


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a function that weights sources by name, with ``None`` for the null source."""
    if min([default, *weights.values()]) < 0:
        raise ValueError("A weight cannot be negative")

    def assign_weights(sources: DataFrame) -> DataFrame:
        cases = [
            when(col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*cases, lit(float(default))))

    return assign_weights


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that weights sources round-robin in code point order, nulls last."""
    if not weights or min(weights) < 0:
        raise ValueError("Give at least one weight, and no negative ones")

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = number_rows(sources, [col("source").asc_nulls_last()], "rank")
        index = ((col("rank") - 1) % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", lit([float(weight) for weight in weights])[index]
        )

    return assign_weights


def allocate_source_targets(
    sources: DataFrame, volume: float, max_repeats: float
) -> DataFrame:
    """Add each source's ``target``: its share, by ``weight``, of ``volume`` times the total size.

    Targets are capped at ``max_repeats`` times ``source_size``. The excess is redistributed to the
    other sources by weight until none exceeds its cap or all are capped.
    """
    cap = f"{float(max_repeats)!r}D * source_size"
    scale, n_capped = 0.0, -1
    while True:
        is_capped = f"weight * {scale!r}D >= {cap}"
        totals = sources.agg(
            *named_columns(
                n_full=f"count_if({is_capped})",
                unplaced=f"sum({float(volume)!r}D * source_size - if({is_capped}, {cap}, 0))",
                open_weight=f"sum(if({is_capped}, 0, weight))",
            )
        ).first()
        if totals.n_full <= n_capped or not totals.open_weight:
            return add_columns(sources, target=f"least(weight * {scale!r}D, {cap})")
        scale = totals.unplaced / totals.open_weight
        n_capped = totals.n_full


def _uniform(*keys: object) -> str:
    """Build SQL for a pseudorandom number in [0, 1) that depends only on the keys."""
    return f"(shiftrightunsigned(xxhash64({', '.join(map(str, keys))}), 11) / {float(2**53)!r}D)"


def _pivotal_step(random_draw: str) -> str:
    """Build SQL for the new ``state`` after a pivotal step between ``state.holder`` and ``rival``.

    An entry's ``mass`` is its size times its probability. The winner takes the combined mass, up to
    its size. If it reaches that size, it is added to ``chosen`` and the other carries the remainder.
    """
    total_mass = "(state.holder.mass + rival.mass)"
    max_mass = f"least(state.holder.size, {total_mass})"
    min_mass = f"greatest(0D, {total_mass} - rival.size)"
    holder_wins = (
        f"{random_draw} * ({max_mass} - {min_mass}) < state.holder.mass - {min_mass}"
    )

    def build_state(holder: str, mass: str, selected: str) -> str:
        entry = (
            f"struct({holder}.doc_id AS doc_id, {holder}.size AS size, {mass} AS mass)"
        )
        return f"struct({entry} AS holder, {selected} AS chosen)"

    selected_state = build_state(
        "pair[1]",
        f"{total_mass} - pair[0].size",
        "state.chosen || array(pair[0].doc_id)",
    )
    pending_state = build_state("pair[0]", total_mass, "state.chosen")
    winner_first = (
        f"if({holder_wins}, array(state.holder, rival), array(rival, state.holder))"
    )
    return let(
        "pair",
        winner_first,
        f"if({total_mass} >= pair[0].size, {selected_state}, {pending_state})",
    )


def round_probabilities(
    entries: DataFrame, seed: int, fan_in: int = FAN_IN
) -> DataFrame:
    """Return the ``doc_id`` of each entry whose probability (``chance``) is rounded up to 1.

    Entries have a ``size``, a ``stratum`` and its ``n_docs``. Each stratum is hash-partitioned over
    the leaves of its own reduction tree. Each node applies pivotal steps to its entries and passes
    the one left undecided to its parent. At the root, a Bernoulli draw decides the last entry.
    """
    if fan_in < 2:
        raise ValueError("A duel takes two")
    undecided = entries.selectExpr(
        "stratum",
        f"pmod(xxhash64({seed}, doc_id), ceil(n_docs / {fan_in})) AS node",
        "struct(doc_id, size, size * chance AS mass) AS entry",
    )
    selected = []
    for level in count():
        sort_key = f"xxhash64({seed}, 'turn', {level}, entry.doc_id)"
        queues = undecided.groupBy("stratum", "node").agg(
            *named_columns(
                queue=f"sort_array(collect_list(struct({sort_key} AS turn, entry))).entry"
            )
        )
        initial_state = (
            "struct(queue[0] AS holder, slice(queue.doc_id, 1, 0) AS chosen)"
        )
        step = _pivotal_step(_uniform(seed, "'duel'", level, "rival.doc_id"))
        final_state = f"aggregate(slice(queue, 2, size(queue)), {initial_state}, (state, rival) -> {step})"
        nodes, metrics = materialize_with_metrics(
            queues.select("stratum", "node", *named_columns(outcome=final_state)),
            last_node="max(node)",
        )
        selected.append(nodes.selectExpr("explode(outcome.chosen) AS doc_id"))
        undecided = nodes.selectExpr(
            "stratum", f"node DIV {fan_in} AS node", "outcome.holder AS entry"
        )
        if not metrics["last_node"]:
            random_draw = _uniform(seed, "'root'", "entry.doc_id")
            selected_at_root = undecided.filter(
                f"{random_draw} * entry.size < entry.mass"
            ).select("entry.doc_id")
            return union_all([*selected, selected_at_root])


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    volume: float = 1.0,
    max_repeats: int = 4,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute the ``copies`` of each document for a mix of ``volume`` times the corpus word count.

    Also returns ``doc_id``, ``source``, ``size`` (in words), and the source's ``source_size`` and
    ``target``. No document is sampled more than ``max_repeats`` times. The plan depends on the
    seed, but not on row order or partitioning.

    Null is treated as a separate source. Null or blank texts have size 0 and are excluded from
    pivotal sampling. Rows with a null id are dropped. Rows with the same id form one document with
    their total size and minimum source. Other columns are ignored, and empty input returns no rows.
    """
    doc_sizes = materialize(
        docs.filter("doc_id IS NOT NULL")
        .select("doc_id", "source", *named_columns(size=word_count("text")))
        .groupBy("doc_id")
        # Wrap the source in a struct to make the join key null-safe.
        .agg(*named_columns(stratum="struct(min(source) AS source)", size="sum(size)"))
    )
    sources = doc_sizes.groupBy("stratum").agg(
        *named_columns(source_size="sum(size)", n_docs="count(*)")
    )
    weighted_sources = weight_fn(
        materialize(add_columns(sources, source="stratum.source"))
    )
    targets = allocate_source_targets(weighted_sources, volume, max_repeats).selectExpr(
        "stratum",
        "source_size",
        "n_docs",
        "target",
        "coalesce(try_divide(target, source_size), 0D) AS rate",
    )
    with_rates = Lookup(targets).attach(doc_sizes, ["stratum"], salt_by="doc_id")
    entries = add_columns(with_rates, chance="rate - floor(rate)").filter(
        "chance > 0 AND size > 0"
    )
    extra_copies = add_columns(round_probabilities(entries, seed, fan_in), extra="1")
    return with_rates.join(extra_copies, "doc_id", "left").selectExpr(
        "doc_id",
        "stratum.source",
        "size",
        "source_size",
        "target",
        "int(floor(rate) + coalesce(extra, 0)) AS copies",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of ``docs`` by its ``copies`` in ``plan``, preserving all columns."""
    return (
        docs.selectExpr("doc_id", "struct(*) AS document")
        .join(plan.select("doc_id", "copies"), "doc_id")
        .selectExpr("inline(array_repeat(document, copies))")
    )
