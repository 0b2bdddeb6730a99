"""Nearest-neighbour search between stations, using a spatial index to avoid a cross join.

Sites are points on the unit sphere, indexed in a hierarchical grid of cubes whose edge halves at
each level. Another point in the same cube gives an upper bound on the nearest-neighbour distance,
which is the radius of the exact search. Few sites can be isolated enough to probe the same cube,
so the number of comparisons stays linear in the number of sites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from stationlake.functions.sql import add_columns, named_columns
from stationlake.operators.readings import deduplicate_readings
from stationlake.operators.sites import HAS_VALID_COORDINATES, deduplicate_sites
from stationlake.scaling.checkpoints import freeze
from stationlake.scaling.joins import Lookup

EARTH_RADIUS_KM = 6371
TIE_TOLERANCE_KM = 1e-6

# Level 0 is one cube enclosing the sphere; at the last level the edge is close to the tie tolerance.
_ROOT_CUBE_EDGE = 4
_MAX_LEVEL = 33
_AXES = ("x", "y", "z")
_CUBE_KEY = ["cube_x", "cube_y", "cube_z", "level"]


def _cube_index(coordinate: str) -> str:
    return f"floor(({coordinate} + {_ROOT_CUBE_EDGE / 2}) * shiftleft(1L, level) / {_ROOT_CUBE_EDGE})"


def _chord_distance(point_a: str, point_b: str) -> str:
    return f"sqrt({' + '.join(f'pow({point_a}.{axis} - {point_b}.{axis}, 2)' for axis in _AXES)})"


def _assign_cubes(sites: DataFrame) -> DataFrame:
    levels = add_columns(sites, level=f"explode(sequence(0, {_MAX_LEVEL}))")
    return add_columns(
        levels, **{f"cube_{axis}": _cube_index(f"point.{axis}") for axis in _AXES}
    )


def _index_candidates(sites: DataFrame) -> DataFrame:
    """Index the candidate neighbours by their cube at every level.

    Among co-located stations, only the first two by acronym can win a tie-break.
    """
    rank_expr = (
        "row_number() OVER (PARTITION BY point.x, point.y, point.z ORDER BY acronym)"
    )
    candidates = add_columns(sites, place=rank_expr).filter("place <= 2")
    return _assign_cubes(candidates).selectExpr(
        "struct(acronym, point) AS other", *_CUBE_KEY
    )


def _find_search_cubes(sites: DataFrame) -> DataFrame:
    """Return up to eight cubes per site that are guaranteed to contain its nearest neighbours.

    Each cube is aggregated to two representative sites, so any site in it has another to measure to.
    """
    indexed_sites = _assign_cubes(sites)
    shared_cubes = (
        indexed_sites.groupBy(*_CUBE_KEY)
        .agg(
            *named_columns(
                one="min(struct(acronym, point))", another="max(struct(acronym, point))"
            )
        )
        .filter("one.acronym != another.acronym")
    )
    radius_margin = 1.01 * TIE_TOLERANCE_KM / EARTH_RADIUS_KM
    search_radii = (
        add_columns(
            indexed_sites.join(shared_cubes, _CUBE_KEY),
            mate="if(one.acronym = acronym, another, one)",
        )
        .groupBy("acronym", "point")
        .agg(
            *named_columns(
                reach=f"min({_chord_distance('point', 'mate.point')}) + {radius_margin}"
            )
        )
    )
    level_expr = f"int(greatest(0, least({_MAX_LEVEL}, floor(log2({_ROOT_CUBE_EDGE} / (2 * reach))))))"
    probes = add_columns(search_radii, level=level_expr)
    for axis in _AXES:
        low, high = (_cube_index(f"point.{axis} {sign} reach") for sign in "-+")
        probes = add_columns(
            probes, **{f"cube_{axis}": f"explode(sequence({low}, {high}))"}
        )
    return probes


def find_nearest_neighbours(locations: DataFrame) -> DataFrame:
    """Return ``neighbour`` and ``distance_km`` for each distinct ``acronym`` with valid coordinates.

    Distances within ``TIE_TOLERANCE_KM`` of the minimum are ties, broken by the lowest acronym.
    """
    point_expr = """struct(
        cos(radians(latitude)) * cos(radians(longitude)) AS x,
        cos(radians(latitude)) * sin(radians(longitude)) AS y,
        sin(radians(latitude)) AS z)"""
    sites = freeze(
        locations.filter(HAS_VALID_COORDINATES).select(
            "acronym", *named_columns(point=point_expr)
        )
    )
    chord_expr = _chord_distance("point", "other.point")
    distance_expr = f"{2 * EARTH_RADIUS_KM} * asin(least(1, {chord_expr} / 2))"
    pairs = freeze(
        _find_search_cubes(sites)
        .join(_index_candidates(sites), _CUBE_KEY)
        .filter(f"other.acronym != acronym AND {chord_expr} <= reach")
        .select(
            "acronym",
            *named_columns(neighbour="other.acronym", distance_km=distance_expr),
        )
    )
    return (
        pairs.join(
            pairs.groupBy("acronym").agg(*named_columns(least_km="min(distance_km)")),
            "acronym",
        )
        .filter(f"distance_km <= least_km + {TIE_TOLERANCE_KM}")
        .groupBy("acronym")
        .agg(*named_columns(nearest="min(struct(neighbour, distance_km))"))
        .select("acronym", "nearest.*")
    )


def compare_with_neighbour(
    base: DataFrame, station_sites: DataFrame, variable: str
) -> DataFrame:
    """Compare a variable with the nearest station's, over timestamps where both have a value."""
    stations = (
        base.select("acronym").distinct().selectExpr("*", "lower(acronym) AS site_code")
    )
    neighbours = Lookup(
        find_nearest_neighbours(
            stations.join(deduplicate_sites(station_sites), "site_code")
        )
    )
    readings = deduplicate_readings(base, variable).filter(f"{variable} IS NOT NULL")
    neighbour_readings = readings.selectExpr(
        "acronym AS neighbour", "ts", f"{variable} AS their_value"
    )
    difference_expr = f"({variable} - their_value)"
    difference_stats = (
        neighbours.attach(readings, ["acronym"], salt_by="ts")
        .join(neighbour_readings, ["ts", "neighbour"])
        .groupBy("acronym")
        .agg(
            *named_columns(
                n_common="count(*)",
                mean_difference=f"avg({difference_expr})",
                rms_difference=f"sqrt(avg({difference_expr} * {difference_expr}))",
            )
        )
    )
    return neighbours.rows.join(difference_stats, "acronym", "left").fillna(
        {"n_common": 0}
    )
