"""Physical checks and metrics for solar readings: component closure, daily energy and turbidity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stationlake.functions.numbers import null_if_invalid
from stationlake.functions.sql import add_columns, named_columns, text_literal
from stationlake.functions.times import LOCAL_ZONE, date_of, local_time, month_of
from stationlake.operators import sun
from stationlake.operators.readings import (
    ROUNDING_MARGIN,
    get_reading_times,
    deduplicate_readings,
)
from stationlake.operators.sites import (
    HAS_VALID_COORDINATES,
    deduplicate_sites,
    with_site_coordinates,
)
from stationlake.scaling.joins import Lookup

COMPONENTS = ("glo_avg", "dif_avg", "dir_avg")

# In W/m^2. Values above the maximum are faults; below the minimum, the closure ratio is unreliable.
MAX_IRRADIANCE = 1500
MIN_CLOSURE_IRRADIANCE = 50

CLOSURE_LIMITS = (0.95, 1.05)
MIN_CALIBRATION_READINGS = 30
MIN_CLEAR_MINUTES = 30

# Long and Dutton (2002) limits in W/m^2, most severe first: a lower bound and per-component upper
# bounds. ``top`` is the extraterrestrial irradiance and ``mu`` the cosine of the zenith angle.
IRRADIANCE_LIMITS = {
    "impossible": (
        -4,
        {
            "glo_avg": "1.5 * top * pow(mu, 1.2) + 100",
            "dif_avg": "0.95 * top * pow(mu, 1.2) + 50",
            "dir_avg": "top",
        },
    ),
    "rare": (
        -2,
        {
            "glo_avg": "1.2 * top * pow(mu, 1.2) + 50",
            "dif_avg": "0.75 * top * pow(mu, 1.2) + 30",
            "dir_avg": "0.95 * top * pow(mu, 0.2) + 10",
        },
    ),
}

_SITE_ALTITUDE = "if(altitude BETWEEN -500 AND 9000, altitude, 0)"

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def _filter_daylight(solar_base: DataFrame, station_sites: DataFrame) -> DataFrame:
    """Return daylight readings from sites with valid coordinates, adding ``component_sum``."""
    readings = sun.with_zenith(
        with_site_coordinates(
            deduplicate_readings(solar_base, *COMPONENTS), station_sites
        )
    )
    return add_columns(readings, component_sum=sun.COMPONENT_SUM).filter("zenith < 90")


def check_daily_closure(solar_base: DataFrame, station_sites: DataFrame) -> DataFrame:
    """Count readings per station and date where global irradiance deviates from the component sum."""
    low, high = CLOSURE_LIMITS
    eligible_readings = _filter_daylight(solar_base, station_sites).filter(
        f"glo_avg IS NOT NULL AND component_sum > {MIN_CLOSURE_IRRADIANCE}"
    )
    return (
        add_columns(eligible_readings, ratio="glo_avg / component_sum")
        .groupBy("acronym", *named_columns(obs_date=date_of("ts")))
        .agg(
            *named_columns(
                n_tested="count(*)",
                n_low=f"count_if({low} - ratio > {ROUNDING_MARGIN})",
                n_high=f"count_if(ratio - {high} > {ROUNDING_MARGIN})",
                mean_ratio="avg(ratio)",
            )
        )
    )


def find_limit_violations(solar_base: DataFrame, station_sites: DataFrame) -> DataFrame:
    """Return the distinct values flagged ``impossible`` or ``rare`` for the solar position."""
    readings = solar_base.select("acronym", "ts", *COMPONENTS)
    with_zenith = sun.with_zenith(
        with_site_coordinates(readings, station_sites)
    ).filter("zenith IS NOT NULL")
    enriched = add_columns(
        with_zenith,
        top=sun.extraterrestrial_irradiance(),
        mu=f"greatest({sun.COS_ZENITH}, 0)",
    )

    def build_flag_expr(name: str) -> str:
        cases = (
            f"WHEN {null_if_invalid(name)} NOT BETWEEN {lower_bound} AND {upper_bounds[name]} THEN '{severity}'"
            for severity, (lower_bound, upper_bounds) in IRRADIANCE_LIMITS.items()
        )
        return f"CASE {' '.join(cases)} END"

    stack_args = ", ".join(
        f"'{name}', {name}, {build_flag_expr(name)}" for name in COMPONENTS
    )
    unpivot_expr = (
        f"stack({len(COMPONENTS)}, {stack_args}) AS (variable, reading, flag)"
    )
    return (
        enriched.selectExpr("acronym", "ts", unpivot_expr, "zenith")
        .filter("flag IS NOT NULL")
        .distinct()
    )


def fit_monthly_calibration(
    solar_base: DataFrame, station_sites: DataFrame
) -> DataFrame:
    """Regress global irradiance on the component sum by least squares, per station and month.

    The fit uses the small difference between the two, which avoids catastrophic cancellation
    when computing the residual variance.
    """
    is_in_range = " AND ".join(
        f"{name} BETWEEN 0 AND {MAX_IRRADIANCE}" for name in COMPONENTS
    )
    moments = (
        _filter_daylight(solar_base, station_sites)
        .filter(is_in_range)
        .selectExpr(
            "acronym", "ts", "component_sum AS x", "glo_avg - component_sum AS excess"
        )
        .groupBy("acronym", *named_columns(month_start=month_of("ts")))
        .agg(
            *named_columns(
                n_readings="count(*)",
                slope=f"""
                    CASE WHEN count(*) >= {MIN_CALIBRATION_READINGS} AND max(x) - min(x) >= 1
                         THEN covar_pop(x, excess) / var_pop(x) END""",
                x_mean="avg(x)",
                x_variance="var_pop(x)",
                excess_mean="avg(excess)",
                excess_variance="var_pop(excess)",
            )
        )
    )
    return moments.select(
        "acronym",
        "month_start",
        "n_readings",
        *named_columns(
            gain="1 + slope",
            intercept="excess_mean - slope * x_mean",
            rmse="sqrt(abs(excess_variance - slope * slope * x_variance))",
        ),
    )


def compute_daily_energy(
    solar_base: DataFrame, station_sites: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Sum measured and clear-sky energy (Wh/m^2) over the same minutes, per station and local date."""
    readings = deduplicate_readings(solar_base, "glo_avg").filter("glo_avg IS NOT NULL")
    daily_totals = (
        sun.with_clear_sky(
            sun.with_zenith(with_site_coordinates(readings, station_sites))
        )
        .groupBy("acronym", *named_columns(local_date=date_of(local_time("ts", zone))))
        .agg(
            *named_columns(
                n_minutes="count(*)",
                irradiation_wh="sum(greatest(glo_avg, 0)) / 60",
                clearsky_wh="sum(clearsky_ghi) / 60",
            )
        )
    )
    return add_columns(
        daily_totals,
        clearsky_index="if(clearsky_wh >= 1, irradiation_wh / clearsky_wh, NULL)",
    )


def estimate_irradiance_quantiles(
    solar_base: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Compute approximate quantiles of positive irradiance per station and for the network.

    Each task pre-aggregates its rows into mergeable sketches, so only sketches are shuffled.
    """
    probabilities = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    agg_exprs = {
        name: f"""struct(count({name}) AS n_values,
            percentile_approx({name}, array({probabilities}), {_QUANTILE_ACCURACY}) AS estimates)"""
        for name in COMPONENTS
    }
    stack_args = ", ".join(f"{text_literal(name)}, {name}" for name in COMPONENTS)
    positive_readings = solar_base.select(
        "acronym",
        *named_columns(
            **{
                name: f"if({name} > 0, {null_if_invalid(name)}, NULL)"
                for name in COMPONENTS
            }
        ),
    ).filter(f"coalesce({', '.join(COMPONENTS)}) IS NOT NULL")
    return (
        positive_readings.selectExpr(
            "*", "explode(array('station', 'network')) AS scope"
        )
        .groupBy(*named_columns(acronym="if(scope = 'station', acronym, '')"), "scope")
        .agg(*named_columns(**agg_exprs))
        .selectExpr(
            "scope",
            "acronym",
            f"stack({len(COMPONENTS)}, {stack_args}) AS (variable, sketch)",
        )
        .selectExpr("*", "posexplode(sketch.estimates) AS (position, estimate)")
        .selectExpr(
            "scope",
            "acronym",
            "variable",
            f"array({', '.join(map(str, percentiles))})[position] AS pct",
            "sketch.n_values",
            "estimate",
        )
    )


def estimate_turbidity(solar_base: DataFrame, station_sites: DataFrame) -> DataFrame:
    """Estimate a ``turbidity`` climatology by ``acronym`` and ``month`` from station readings.

    Uses the median implied by direct irradiance over cloudless minutes with zenith below 80 degrees.
    """
    is_cloudless = f"""
        zenith < 80 AND dir_avg BETWEEN 200 AND {MAX_IRRADIANCE}
        AND dif_avg BETWEEN 0 AND 0.25 * glo_avg"""
    cloudless_readings = _filter_daylight(solar_base, station_sites).filter(
        is_cloudless
    )
    return (
        add_columns(
            cloudless_readings, implied=sun.implied_turbidity("dir_avg", _SITE_ALTITUDE)
        )
        .groupBy("acronym", *named_columns(month="month(ts)"))
        .agg(
            *named_columns(
                n="count(*)",
                turbidity="median(round(greatest(1, least(10, implied)), 2))",
            )
        )
        .filter(f"n >= {MIN_CLEAR_MINUTES}")
        .drop("n")
    )


def _lookup_monthly_turbidity(station_sites: DataFrame, grid: DataFrame) -> DataFrame:
    """Join each site to its grid cell's twelve ``monthly`` values, setting invalid ones to null."""
    site_cells = add_columns(
        deduplicate_sites(station_sites),
        lat_south=f"if({HAS_VALID_COORDINATES}, least(floor(latitude), 89), NULL)",
        lon_west=f"if({HAS_VALID_COORDINATES}, least(floor(longitude), 179), NULL)",
    )
    value_expr = "get(monthly, month)"
    monthly_expr = f"transform(sequence(0, 11), month -> if({value_expr} BETWEEN 1 AND 10, {value_expr}, NULL))"
    site_turbidity = add_columns(
        site_cells.join(grid, ["lat_south", "lon_west"], "left"), monthly=monthly_expr
    )
    sum_expr = "aggregate(array_compact(monthly), 0D, (total, value) -> total + value)"
    return add_columns(
        site_turbidity, yearly=f"try_divide({sum_expr}, size(array_compact(monthly)))"
    )


def compute_seasonal_clear_sky(
    solar_base: DataFrame, station_sites: DataFrame, grid: DataFrame
) -> DataFrame:
    """Compute clear-sky irradiance corrected for refraction, site altitude and seasonal turbidity.

    ``grid`` is a global climatology of one-degree cells. Its values apply at mid-month and are
    linearly interpolated. ``turbidity_source`` is ``grid`` if both months are valid, ``grid_mean``
    if either was imputed with the cell's mean, and ``default`` if the cell has no valid value.
    """
    sites = Lookup(_lookup_monthly_turbidity(station_sites, grid))
    reading_times = add_columns(
        get_reading_times(solar_base), site_code="lower(acronym)"
    )
    enriched = add_columns(
        sun.with_zenith(
            sites.attach(reading_times, ["site_code"], "left", salt_by="ts")
        ),
        altitude=_SITE_ALTITUDE,
        season="month(ts) - 1.5D + (day(ts) - 0.5D) / day(last_day(ts))",
    )
    adjacent_months = [
        f"monthly[int(pmod(floor(season) + {offset}, 12))]" for offset in (0, 1)
    ]
    before, after = (
        f"coalesce({month}, yearly, {sun.DEFAULT_TURBIDITY})"
        for month in adjacent_months
    )
    interpolation_expr = f"{before} + ({after} - {before}) * (season - floor(season))"
    source_expr = f"""
        CASE WHEN zenith IS NULL THEN NULL WHEN yearly IS NULL THEN 'default'
             WHEN {" + ".join(adjacent_months)} IS NULL THEN 'grid_mean' ELSE 'grid' END"""
    model_inputs = add_columns(
        enriched,
        zenith=sun.refracted_zenith("altitude"),
        turbidity=f"if(zenith IS NULL, NULL, {interpolation_expr})",
        turbidity_source=source_expr,
    )
    return sun.with_clear_sky(model_inputs, "altitude", "turbidity").selectExpr(
        "acronym",
        "ts",
        "zenith AS apparent_zenith",
        "turbidity AS linke_turbidity",
        "turbidity_source",
        *sun.CLEAR_SKY_COLUMNS,
    )
