"""Spark implementation of the exact Jaccard similarity self-join.

1. Prefilter all documents by their segment signatures, which leaves few candidates.
2. Deduplicate candidates with identical words, then assign them to size-bounded shards by anchor,
   which co-locates most near-duplicates.
3. Index each shard's subsets and single-shingle deletions, and select each document's cheapest
   probes.
4. Build one tile per shard and one per pair of shards with a matching probe. Every candidate pair
   belongs to exactly one tile, where it is verified.
5. Merge the per-tile spanning star graphs into connected components.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from stationlake.functions.sql import add_columns, named_columns, union_all
from stationlake.llm.jaccard import allocation, screening, verification
from stationlake.llm.jaccard.segments import SizeBands
from stationlake.llm.support.components import connected_components
from stationlake.llm.support.crowds import salted_join
from stationlake.llm.support.documents import exclude_documents
from stationlake.llm.support.phases import materialize, materialize_with_metrics
from stationlake.scaling.parallelism import repartition_if_small

SHARD_SHINGLES = 300_000
BUCKET_SIGNATURES = 500_000

# Fixed overhead added to each document's shingle count, which caps the documents per shard.
_DOCUMENT_WEIGHT = 300
_FAMILIES_PER_SHARD = 8

_MEMBER_COLUMNS = ("doc_id", "shard", "group_size", "text")

# Takes the documents of each tile and returns their verified links.
Verifier = Callable[[DataFrame], DataFrame]


def _prefilter_documents(texts: DataFrame, bands: SizeBands, width: int) -> DataFrame:
    """Return one profile per id, with ``is_open`` flagging documents that may have a match."""
    profiles, metrics = materialize_with_metrics(
        texts.mapInArrow(
            partial(screening.profile, bands=bands, width=width),
            screening.PROFILE_SCHEMA,
        ),
        n_signatures="sum(size(signatures))",
    )
    n_buckets = (metrics["n_signatures"] or 0) // BUCKET_SIGNATURES + 1
    find_shared = partial(screening.find_shared, n_buckets=n_buckets)
    shared_counts = (
        profiles.select("doc_id", "signatures")
        .mapInArrow(
            partial(screening.scatter, n_buckets=n_buckets), screening.SCATTERED_SCHEMA
        )
        .groupBy("destination")
        .applyInArrow(lambda bucket: find_shared(bucket), screening.VOTES_SCHEMA)
        .groupBy("destination")
        .applyInArrow(screening.count_shared, screening.SHARED_SCHEMA)
    )
    return materialize(
        profiles.groupBy("doc_id")
        .agg(*named_columns(profile="max(struct(n_shingles, digest, version, spare))"))
        .join(shared_counts, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "profile.*",
            # A text with too many empty segments is a candidate even if it shares no signature.
            "coalesce(anchor, doc_id) AS anchor",
            "coalesce(n_shared, 0) > profile.spare AS is_open",
        )
    )


def _with_families(candidates: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add ``family``, the anchor's anchor, since votes in a large cluster are batch-local."""
    anchors = (
        candidates.groupBy("anchor")
        .agg(*named_columns(group_size="count(*)"))
        .join(profiles.selectExpr("doc_id AS anchor", "anchor AS family"), "anchor")
    )
    return salted_join(candidates, anchors, ["anchor"], "doc_id")


def _assign_shards(
    unique_docs: DataFrame, texts: DataFrame, n_shards: int, shard_shingles: int
) -> DataFrame:
    """Assign each deduplicated document a ``shard`` and attach its ``text``.

    Small families are hashed into shared shards. Each large family gets dedicated shards in
    proportion to its weight, which avoids skew from hash placement.
    """
    large_families = (
        unique_docs.groupBy("family")
        .agg(*named_columns(family_weight="sum(weight)", group_size="count(*)"))
        .filter(f"family_weight > {shard_shingles // _FAMILIES_PER_SHARD}")
    )
    salt = f"pmod(xxhash64(doc_id), family_weight DIV {shard_shingles} + 1)"
    dedicated_shard = f"shiftrightunsigned(xxhash64(family, {salt}), 1)"
    sharded = add_columns(
        salted_join(unique_docs, large_families, ["family"], "doc_id", "left"),
        shard=f"if(family_weight IS NULL, pmod(xxhash64(family), {n_shards}), {dedicated_shard})",
    )
    join_keys = ["doc_id", "version"]
    return materialize(
        sharded.selectExpr(*join_keys, "shard", "n_copies AS group_size")
        .join(texts, join_keys)
        .dropDuplicates(join_keys)
        .drop("version")
    )


def _allocate_probes(
    members: DataFrame, bands: SizeBands, width: int, n_buckets: int
) -> DataFrame:
    shards = members.groupBy("shard")
    count_signatures = partial(
        allocation.tally, bands=bands, width=width, n_buckets=n_buckets
    )
    allocate = partial(allocation.allocate, bands=bands, width=width)
    global_counts = (
        shards.applyInArrow(
            lambda shard: count_signatures(shard), allocation.PARTIAL_COUNT_SCHEMA
        )
        .groupBy("destination")
        .applyInArrow(allocation.reply, allocation.REPLY_SCHEMA)
    )
    return materialize(
        shards.cogroup(global_counts.groupBy("destination")).applyInArrow(
            lambda shard, counts: allocate(shard, counts), allocation.ENTRY_SCHEMA
        )
    )


def _explode_postings(entries: DataFrame, column: str) -> DataFrame:
    return entries.selectExpr(
        f"explode({column}) AS list", "shard", "doc_id", "n_shingles"
    )


def _join_postings(probes: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the matched ids (``parties``) per posting list and shard pair (``low``, ``high``).

    Documents are aggregated by shard first, so a hot list does not produce a row per document pair.
    """
    probe_groups, posting_groups = (
        side.groupBy("list", "shard")
        .agg(*named_columns(ids="sort_array(collect_set(doc_id))"))
        .toDF("list", name, f"{name}_ids")
        for side, name in ((probes, "asking"), (postings, "holding"))
    )
    return probe_groups.join(posting_groups, "list").selectExpr(
        "least(asking, holding) AS low",
        "greatest(asking, holding) AS high",
        "asking_ids || holding_ids AS parties",
    )


def _intra_shard_tiles(entries: DataFrame) -> DataFrame:
    return entries.selectExpr(
        "shard AS low", "shard AS high", *_MEMBER_COLUMNS, "probes", "listed"
    )


def _cross_shard_tiles(entries: DataFrame, matches: DataFrame) -> DataFrame:
    """Build a tile for each shard pair, containing only the documents matched by a probe."""
    members = entries.selectExpr(
        *_MEMBER_COLUMNS, "far_probes AS probes", "far_listed AS listed"
    )
    return (
        matches.groupBy("low", "high")
        .agg(*named_columns(parties="collect_set(parties)"))
        .selectExpr(
            "low", "high", "explode(array_distinct(flatten(parties))) AS doc_id"
        )
        .join(members, "doc_id")
    )


def _all_tiles(entries: DataFrame, matches: DataFrame) -> DataFrame:
    return _intra_shard_tiles(entries).unionByName(
        _cross_shard_tiles(entries, matches.filter("low != high"))
    )


def _verify(tiles: DataFrame, bands: SizeBands, width: int) -> DataFrame:
    verify = partial(verification.verify, bands=bands, width=width)
    by_tile = tiles.groupBy("low", "high")
    return materialize(
        by_tile.applyInArrow(lambda tile: verify(tile), verification.LINK_SCHEMA)
    )


def _components(links: DataFrame) -> DataFrame:
    return connected_components(links.select("doc_id", "peer")).toDF("doc_id", "peer")


def _verify_all(entries: DataFrame, verify: Verifier) -> DataFrame:
    """Return each linked document's ``n_links`` and its component's minimum id as ``peer``."""
    matches = _join_postings(
        _explode_postings(entries, "far_probes"),
        _explode_postings(entries, "far_listed"),
    )
    links = verify(_all_tiles(entries, matches))
    counts = links.groupBy("doc_id").agg(*named_columns(n_links="sum(n_links)"))
    return counts.join(_components(links), "doc_id", "left")


def _reshard_outliers(outliers: DataFrame, shard_shingles: int) -> DataFrame:
    """Reassign the outliers of each ``main`` component to as few new shards as will fit them.

    A large cluster is replicated to every shard with one of its outliers, so they must be co-located.
    """
    outlier_weights = (
        outliers.groupBy("main", "doc_id", "n_shingles")
        .agg(*named_columns(n="count(*)"))
        .groupBy("main")
        .agg(
            *named_columns(
                weight=f"sum(n_shingles + {_DOCUMENT_WEIGHT})", group_size="sum(n)"
            )
        )
    )
    salt = f"pmod(xxhash64(doc_id), weight DIV {shard_shingles} + 1)"
    weighted = salted_join(outliers, outlier_weights, ["main"], "doc_id")
    return materialize(
        add_columns(weighted, shard=f"xxhash64(main, {salt})").select(outliers.columns)
    )


def _verify_connectivity(
    entries: DataFrame, verify: Verifier, shard_shingles: int
) -> DataFrame:
    """Label linked documents with their component's minimum id (``peer``), skipping redundant links.

    The first pass matches one probe per document against a single representative of that posting
    list, which connects large clusters. The second pass verifies the remaining matches, except
    those within each list's largest component.
    """
    probes = _explode_postings(entries, "far_probes")
    postings = _explode_postings(entries, "far_listed")
    representatives = postings.groupBy("list").agg(
        *named_columns(doc_id="min(doc_id)", shard="min_by(shard, doc_id)")
    )
    first_probes = _explode_postings(entries, "slice(sort_array(far_probes), 1, 1)")
    initial_components = _components(
        verify(_all_tiles(entries, _join_postings(first_probes, representatives)))
    )

    both_sides = union_all(
        [add_columns(probes, asks="true"), add_columns(postings, asks="false")]
    )
    labeled = materialize(
        add_columns(
            both_sides.join(initial_components, "doc_id", "left"),
            peer="coalesce(peer, doc_id)",
        )
    )
    is_mixed = "count(*) > 1 AND bool_or(asks)"
    mixed_lists = (
        labeled.groupBy("list", "peer")
        .agg(*named_columns(n="count(*)", asks="bool_or(asks)"))
        .groupBy("list")
        .agg(
            *named_columns(
                main="max(struct(n, peer)).peer", is_mixed=is_mixed, group_size="sum(n)"
            )
        )
        .filter("is_mixed")
    )
    unresolved = materialize(
        salted_join(labeled, mixed_lists, ["list"], "doc_id").drop("group_size")
    )
    inliers = unresolved.filter("peer = main")
    outliers = _reshard_outliers(unresolved.filter("peer != main"), shard_shingles)
    matches = _join_postings(
        outliers.filter("asks"), inliers.union(outliers).filter("NOT asks")
    ).union(_join_postings(inliers.filter("asks"), outliers.filter("NOT asks")))
    return _components(
        union_all([initial_components, verify(_cross_shard_tiles(entries, matches))])
    )


def link_similar_documents(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    shard_shingles: int = SHARD_SHINGLES,
) -> DataFrame:
    """Link all document pairs whose shingle sets meet the Jaccard ``threshold``, with full recall.

    Text is split on ASCII whitespace, with A to Z lowercased. A shingle is ``width`` consecutive
    words, or all the words of a shorter text. Returns ``doc_id``, ``n_shingles``, ``component_id``
    (the minimum id in the connected component) and ``n_links`` (the number of linked documents).

    Counting links requires verifying every candidate pair of distinct texts. If ``count_links`` is
    false, ``n_links`` is omitted and near-duplicate clusters are verified only enough to connect them.

    Null or blank texts have no shingles and no links. Rows with a null id are dropped. For
    duplicate ids, the row with the most shingles is used. Other columns are ignored, and empty
    input returns no rows.
    """
    if width < 1:
        raise ValueError("A shingle has at least one word")
    bands = SizeBands(threshold)
    texts = docs.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS version", "text"
    )
    profiles = _prefilter_documents(
        repartition_if_small(texts, docs, "doc_id"), bands, width
    )
    candidates = profiles.filter("is_open")

    first_doc = "min(struct(doc_id, version, family, n_shingles))"
    unique_docs, metrics = materialize_with_metrics(
        _with_families(candidates, profiles)
        .groupBy("digest")
        .agg(*named_columns(first=first_doc, n_copies="count(*)"))
        .selectExpr(
            "digest",
            "first.*",
            "n_copies",
            f"first.n_shingles + {_DOCUMENT_WEIGHT} AS weight",
        ),
        weight="sum(weight)",
    )
    total_weight = metrics["weight"] or 0
    members = _assign_shards(
        unique_docs, texts, total_weight // shard_shingles + 1, shard_shingles
    )
    entries = _allocate_probes(
        members, bands, width, total_weight // BUCKET_SIGNATURES + 1
    )
    verify = partial(_verify, bands=bands, width=width)
    verify_connectivity = partial(_verify_connectivity, shard_shingles=shard_shingles)
    components = (_verify_all if count_links else verify_connectivity)(entries, verify)

    candidate_exprs = {"component_id": "coalesce(peer, doc_id)"}
    singleton_exprs = {"component_id": "doc_id"}
    if count_links:
        candidate_exprs["n_links"], singleton_exprs["n_links"] = (
            "n_copies - 1 + coalesce(n_links, 0)",
            "0L",
        )
    digest_results = unique_docs.join(components, "doc_id", "left").select(
        "digest", *named_columns(group_size="n_copies", **candidate_exprs)
    )
    singletons = profiles.filter("NOT is_open").select(
        "doc_id", "n_shingles", *named_columns(**singleton_exprs)
    )
    linked = salted_join(candidates, digest_results, ["digest"], "doc_id")
    return singletons.unionByName(linked.select(singletons.columns))


def keep_one_per_component(docs: DataFrame, components: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` that ``link_similar_documents`` connected to a smaller id."""
    duplicate_ids = components.filter("component_id != doc_id").select("doc_id")
    return exclude_documents(docs, duplicate_ids)
