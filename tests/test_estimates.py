"""Tests for fits, sketches and models against brute-force references or accuracy guarantees."""

from __future__ import annotations

import math
import statistics
from datetime import datetime, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest

from stationlake.jobs import training
from stationlake.models import clipping, sky, stand_ins, weibull
from stationlake.operators import neighbours, radiation, sun
from stationlake.plans import climate, ingest, quality, solar
from stationlake.plans.index import plain_sql
from stationlake.sources.tables import read_table, read_tables
from tests.support import NOW, assert_same_rows, collect_sorted_rows, run_sql, table

VALID_VALUE_PREDICATE = "isfinite(value) AND value NOT IN (3333, -5555)"


def collect_grouped_values(
    tables_dir: str,
    table_name: str,
    columns: str,
    condition: str,
    set_quantifier: str = "DISTINCT",
):
    """Collect the values matching ``condition``, grouped by station and column."""
    sql = f"""SELECT acronym, variable, list(value) FROM (
        SELECT {set_quantifier} acronym, ts, variable, value
        FROM {table_name} UNPIVOT (value FOR variable IN ({columns})) WHERE {condition}) GROUP BY ALL"""
    return collect_sorted_rows(run_sql(tables_dir, sql))


def make_series_df(spark, table_name: str, column: str, values_by_station: dict):
    rows = [
        {"acronym": station, "ts": NOW + timedelta(minutes=index), column: value}
        for station, values in values_by_station.items()
        for index, value in enumerate(values)
    ]
    return table(spark, table_name, rows)


def fit_weibull_by_bisection(values: list[float]) -> tuple:
    if len(values) < 30 or max(values) < 2 * min(values):
        return len(values), None, None
    scaled = np.array(values) / max(values)
    logs, low, high = np.log(scaled), 1e-3, 1e9
    for _ in range(100):
        shape = math.sqrt(low * high)
        error = np.average(logs, weights=scaled**shape) - 1 / shape - logs.mean()
        low, high = (shape, high) if error < 0 else (low, shape)
    return (
        len(values),
        shape,
        max(values) * float(np.mean(scaled**shape)) ** (1 / shape),
    )


def clip_reference(values: list[float]) -> tuple:
    inliers, n_iterations = values, 0
    while len(inliers) > 1:
        mean, stddev = statistics.mean(inliers), statistics.stdev(inliers)
        next_inliers = [
            value for value in inliers if abs(value - mean) - 3 * stddev <= 1e-6
        ]
        if len(next_inliers) == len(inliers):
            return len(values), len(inliers), n_iterations, mean, stddev
        inliers, n_iterations = next_inliers, n_iterations + 1
    return len(values), 1, n_iterations, inliers[0], None


def test_weibull_fit_matches_bisection(spark, tables):
    columns = "ws10_avg, ws25_avg, ws50_avg"
    range_predicate = "value BETWEEN 0.1 AND 75"
    expected = [
        (acronym, int(column[2:4]), *fit_weibull_by_bisection(values))
        for acronym, column, values in collect_grouped_values(
            tables, "wind_base", columns, range_predicate
        )
    ]
    assert_same_rows(climate.weibull_wind_fit(spark, tables), expected)


def test_weibull_fit_converges_for_stuck_and_spiky_sensors(spark):
    speeds = {
        "STUCK_HIGH": [70.0] * 3000 + [0.1],
        "STUCK_LOW": [0.1] * 3000 + [75.0],
        "TWO": [1.0, 2.0] * 15,
        "FLAT": [3.0] * 40,
        "FEW": [1.0, 9.0],
    }
    fitted_df = weibull.fit_wind_speeds(
        make_series_df(spark, "wind_base", "ws25_avg", speeds)
    )
    assert_same_rows(
        fitted_df, [(s, 25, *fit_weibull_by_bisection(v)) for s, v in speeds.items()]
    )


def test_sigma_clipping_matches_reference(spark, tables):
    groups = collect_grouped_values(
        tables, "weather_base", "tp_sfc, humid_sfc, press", VALID_VALUE_PREDICATE
    )
    expected = [
        (acronym, column, *clip_reference(values)) for acronym, column, values in groups
    ]
    assert_same_rows(quality.sigma_clipped_stats(spark, tables), expected)


def test_sigma_clipping_handles_extreme_outliers_and_many_iterations(
    spark, monkeypatch
):
    monkeypatch.setattr("stationlake.scaling.iteration.MAX_STEPS_IN_ROW", 12)
    values = {
        "HUGE": [950.1, 950.2, 950.3] * 20 + [1e30],
        "LADDER": [0.1] * 30 + [10.0**power for power in range(12)],
        "EQUAL": [0.1] * 7,
        "LONE": [5.0],
    }
    actual_df = clipping.clipped_moments(
        make_series_df(spark, "weather_base", "press", values)
    )
    assert_same_rows(
        actual_df, [(s, "press", *clip_reference(v)) for s, v in values.items()]
    )


def test_approx_quantile_rank_error_is_within_one_percent(spark, tables):
    columns = "glo_avg, dif_avg, dir_avg"
    positive_predicate = f"{VALID_VALUE_PREDICATE} AND value > 0"
    groups: dict[tuple, list] = {}
    for acronym, column, values in collect_grouped_values(
        tables, "solar_base", columns, positive_predicate, "ALL"
    ):
        groups["station", acronym, column] = values
        groups.setdefault(("network", "", column), []).extend(values)
    actual = collect_sorted_rows(solar.approx_irradiance_quantiles(spark, tables))
    assert [row[:4] for row in actual] == [
        (*g, p) for g in sorted(groups) for p in (10, 50, 90, 99)
    ]
    for *group, percentile, count, estimate in actual:
        values = sorted(groups[tuple(group)])
        min_rank = (percentile - 1) * count // 100
        max_rank = math.ceil((percentile + 1) * count / 100)
        assert (
            count == len(values) and estimate in values[max(min_rank - 1, 0) : max_rank]
        )


def test_approx_distinct_count_is_within_five_percent(spark, tables):
    exact_sql = f"""
        SELECT if(grouping(station) = 1, 'network', 'station'), coalesce(station, ''), file_type,
               sum(n_copies)::BIGINT, count(*)
        FROM ({plain_sql(ingest.dedupe_keep_last)}) GROUP BY file_type, ROLLUP (station)"""
    expected = collect_sorted_rows(run_sql(tables, exact_sql))
    actual = collect_sorted_rows(ingest.approx_distinct_readings(spark, tables))
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert [row[4] for row in actual] == pytest.approx(
        [row[4] for row in expected], rel=0.05, abs=3
    )


def assert_cluster_quality(hourly_pdf: pd.DataFrame) -> None:
    points = hourly_pdf[["diffuse_share", "variability"]].to_numpy()
    centroids = hourly_pdf.groupby("sky_class")[["diffuse_share", "variability"]].mean()
    assert list(centroids.index) == list(range(min(3, len(np.unique(points, axis=0)))))
    assert centroids.diffuse_share.is_monotonic_increasing
    distances = np.linalg.norm(points[:, None] - centroids.to_numpy(), axis=2)
    assigned_distances = distances[np.arange(len(points)), hourly_pdf.sky_class]
    assert (assigned_distances <= distances.min(axis=1) + 0.01).all()
    if len(points) >= 100:
        assert (assigned_distances**2).sum() <= (
            (points - points.mean(axis=0)) ** 2
        ).sum() / 2


def test_sky_clusters_converge_and_are_compact(spark, tables):
    mean_expr = "avg(if(isfinite({0}) AND {0} NOT IN (3333, -5555), {0}, NULL))".format
    features_sql = f"""
        SELECT acronym, date_trunc('hour', ts), sum(dif) / sum(glo), 10 * sum(std) / sum(glo)
        FROM (SELECT acronym, ts, {mean_expr("glo_avg")} glo, {mean_expr("dif_avg")} dif,
                     {mean_expr("glo_std")} std FROM solar_base GROUP BY ALL)
        WHERE glo BETWEEN 50 AND 1500 AND dif BETWEEN 0 AND 1500 AND std BETWEEN 0 AND 1500
        GROUP BY ALL HAVING count(*) >= 30"""
    hourly_df = solar.cluster_sky_conditions(spark, tables)
    assert_same_rows(hourly_df.drop("sky_class"), run_sql(tables, features_sql))
    assert_cluster_quality(hourly_df.toPandas())


@pytest.mark.parametrize(
    "points",
    [
        [(0.1, 0.3)] * 5,
        [(0.1, 0.3), (0.9, 0.3)] * 3,
        [(0.5 + n * 1e-6, 0.25) for n in range(150)],
        [(0.5, 0.5)] * 200 + [(0.5001, 0.5), (30.0, 300.0)],
    ],
    ids=["one point", "two points", "a tiny cloud", "a lone outlier"],
)
def test_sky_clustering_handles_degenerate_inputs(spark, points):
    hourly_df = spark.createDataFrame(
        points, "diffuse_share double, variability double"
    )
    assert_cluster_quality(sky.classify_hours(hourly_df).toPandas())


def make_diffuse_examples(spark, tables_dir, transform=lambda df: df):
    base_df, sites_df = read_tables(spark, tables_dir, "solar_base", "station_sites")
    return stand_ins.build_diffuse_examples(transform(base_df), sites_df)


def test_diffuse_model_halves_baseline_error_on_held_out_hours(
    spark, sample_tables, tmp_path
):
    examples_df = make_diffuse_examples(spark, sample_tables)
    result = training.train(
        stand_ins.DIFFUSE_IMPUTATION, examples_df, f"{tmp_path}/a", NOW
    )
    predictions_pdf = result.rows.toPandas()
    train_pdf = examples_df.toPandas().dropna(subset="actual")
    train_pdf = train_pdf[train_pdf.ts.dt.hour % 4 != 0]
    assert (
        len(train_pdf) >= 1000
        and len(predictions_pdf) + len(train_pdf) == examples_df.count()
    )
    assert predictions_pdf.predicted.between(0, predictions_pdf.glo_avg).all()
    model_mae = (predictions_pdf.predicted - predictions_pdf.actual).abs().mean()
    baseline_mae = (
        (
            predictions_pdf.glo_avg * train_pdf.actual.sum() / train_pdf.glo_avg.sum()
            - predictions_pdf.actual
        )
        .abs()
        .mean()
    )
    assert model_mae <= baseline_mae / 2
    reported = result.run.read_report("held_out_error").first()
    assert (reported.model_mae, reported.baseline_mae) == pytest.approx(
        (model_mae, baseline_mae)
    )

    def corrupt_held_out_labels(base_df):
        label_expr = "if(hour(ts) % 4 = 0, 7D, dif_avg) AS dif_avg"
        return base_df.selectExpr("acronym", "ts", "glo_avg", "glo_std", label_expr)

    corrupted_df = make_diffuse_examples(spark, sample_tables, corrupt_held_out_labels)
    retrained = training.train(
        stand_ins.DIFFUSE_IMPUTATION, corrupted_df, f"{tmp_path}/b", NOW
    )
    assert_same_rows(retrained.rows.drop("actual"), result.rows.drop("actual"))


def test_wind_model_outperforms_power_law_and_scores_new_stations(
    spark, sample_tables, tmp_path
):
    predictions_pdf = climate.learn_mast_top_wind(
        spark, sample_tables, output=str(tmp_path)
    ).toPandas()
    assert (
        np.isfinite(predictions_pdf.predicted) & (predictions_pdf.predicted >= 0)
    ).all()
    rmse = ((predictions_pdf.predicted - predictions_pdf.actual) ** 2).mean() ** 0.5
    assert (
        rmse
        <= 0.8
        * (
            (predictions_pdf.ws10_avg * 5 ** (1 / 7) - predictions_pdf.actual) ** 2
        ).mean()
        ** 0.5
    )

    new_station_df = stand_ins.build_mast_top_examples(
        make_series_df(spark, "wind_base", "ws10_avg", {"NEW": [4.0]})
    )
    assert (
        4
        < training.score(stand_ins.MAST_TOP_IMPUTATION, new_station_df, str(tmp_path))
        .first()
        .predicted
        < 8
    )
    with pytest.raises(FileNotFoundError, match="no model"):
        training.score(stand_ins.DIFFUSE_IMPUTATION, new_station_df, str(tmp_path))


def test_nearest_neighbour_search_matches_brute_force(spark):
    random = Random(3)
    coords = [
        (90.0, 0.0),
        (90.0, 77.0),
        (-90.0, 0.0),
        (0.0, 180.0),
        (0.0, -179.99),
        (0.0, 179.98),
    ]
    coords += [(10.0, 10.0)] * 60 + [(-30.0 + n, 5.0) for n in range(5)]
    coords += [(random.uniform(-90, 90), random.uniform(-180, 180)) for _ in range(100)]
    coords += [
        (random.gauss(45, 10**-n), random.gauss(7, 10**-n))
        for n in range(9)
        for _ in "abcd"
    ]
    random.shuffle(coords)
    generated_sites = [(f"S{n:03}", *coord) for n, coord in enumerate(coords)]

    def haversine_km(site, other):
        lat, lon, lat2, lon2 = map(math.radians, (*site[1:], *other[1:]))
        lon_term = math.cos(lat) * math.cos(lat2) * math.sin((lon - lon2) / 2) ** 2
        return (
            2
            * 6371
            * math.asin(min(1, math.sqrt(math.sin((lat - lat2) / 2) ** 2 + lon_term)))
        )

    def find_nearest(site, candidates):
        distances = {
            other[0]: haversine_km(site, other) for other in candidates if other != site
        }
        min_km = min(distances.values())
        return site[0], *min(
            (name, km) for name, km in distances.items() if km <= min_km + 1e-6
        )

    for sites in (generated_sites, [("A", 0.0, 0.0), ("B", 0.0, 180.0)]):
        sites_df = spark.createDataFrame(
            sites, "acronym string, latitude double, longitude double"
        )
        assert_same_rows(
            neighbours.find_nearest_neighbours(sites_df),
            [find_nearest(s, sites) for s in sites],
        )


def test_zenith_and_clear_sky_match_known_values(spark):
    df = spark.sql(
        "SELECT TIMESTAMP_NTZ '2024-01-15 15:00' ts, -10D latitude, -45D longitude"
    )
    row = sun.with_clear_sky(sun.with_zenith(df)).first()
    assert row[3:] == pytest.approx((11.3583, 1068.21, 972.61, 114.65), abs=0.005)


def test_turbidity_estimate_recovers_ground_truth(spark):
    sites_df = table(spark, "station_sites", [(1, "AB", -10.0, -45.0, 800.0)])
    minutes_df = spark.sql(
        """
        SELECT 'AB' AS acronym, -10D AS latitude, -45D AS longitude,
               TIMESTAMP_NTZ '2024-01-15 14:00' + INTERVAL '1' MINUTE * id AS ts FROM range(120)"""
    )
    base_df = sun.with_clear_sky(sun.with_zenith(minutes_df), "800", "3.5").selectExpr(
        "acronym",
        "ts",
        "clearsky_ghi glo_avg",
        "clearsky_dni dir_avg",
        "clearsky_dhi dif_avg",
    )
    assert collect_sorted_rows(radiation.estimate_turbidity(base_df, sites_df)) == [
        ("AB", 1, 3.5)
    ]


def test_seasonal_clear_sky_interpolates_turbidity_and_applies_refraction(spark):
    sites_df = table(
        spark, "station_sites", [(1, "AB", 0.0, 0.0), (2, "CD", -0.01, 0.0)]
    )
    new_year = datetime(2024, 1, 1, 12)
    dawn = datetime(2024, 1, 16, 6, 8)
    keys = [("AB", new_year), ("AB", dawn), ("CD", new_year), ("EF", new_year)]
    climatology_df = table(
        spark, "turbidity_grid", [(0, 0, [4.0, 12.75, *[None] * 9, 6.0])]
    )
    clear_sky_df = radiation.compute_seasonal_clear_sky(
        table(spark, "solar_base", keys), sites_df, climatology_df
    )
    hazy, sunrise, default, unknown = sorted(clear_sky_df.collect())
    assert hazy.linke_turbidity == pytest.approx(5, abs=0.05)
    assert default.linke_turbidity == 3 and hazy.clearsky_dni < default.clearsky_dni
    assert sunrise.linke_turbidity == pytest.approx(4)
    assert 89.5 < sunrise.apparent_zenith < 90 and sunrise.clearsky_ghi > 0
    sources = [row.turbidity_source for row in (hazy, sunrise, default)]
    assert sources == ["grid", "grid_mean", "default"]
    assert unknown[2:] == (None,) * 6


def test_clear_sky_with_climatology_returns_one_in_range_row_per_reading(spark, tables):
    clear_sky_df = solar.clear_sky_with_climatology(spark, tables)
    keys_df = read_table(spark, tables, "solar_base").select("acronym", "ts").distinct()
    assert_same_rows(clear_sky_df.select("acronym", "ts"), keys_df)
    geolocated_pdf = clear_sky_df.where("apparent_zenith IS NOT NULL").toPandas()
    assert all(
        geolocated_pdf[column].between(0, 1500).all()
        for column in sun.CLEAR_SKY_COLUMNS
    )
