"""Imputation models for failed diffuse irradiance and mast-top wind speed sensors."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stationlake.functions.sql import add_columns, named_columns
from stationlake.models.ratios import RatioModel
from stationlake.operators import sun
from stationlake.operators.climate import MAX_SPEED
from stationlake.operators.radiation import MAX_IRRADIANCE
from stationlake.operators.readings import deduplicate_readings
from stationlake.operators.sites import HAS_VALID_COORDINATES, with_site_coordinates

MIN_GLOBAL_IRRADIANCE = 20

# Wind profile power law with the standard 1/7 exponent.
SEVENTH_POWER_RATIO = (50 / 10) ** (1 / 7)


@dataclass(frozen=True)
class ImputationSpec:
    """An imputation model and the constant-ratio baseline it is evaluated against.

    ``baseline_ratio`` is an aggregate over the training examples. ``augment`` may add examples.
    """

    model: RatioModel
    baseline_ratio: str
    augment: Callable[[DataFrame], DataFrame] = lambda examples: examples


def build_diffuse_examples(
    solar_base: DataFrame, station_sites: DataFrame
) -> DataFrame:
    """Build examples from daylight readings, with diffuse irradiance as the target ``actual``.

    The features are derived from global irradiance and solar position: binned clear-sky index,
    intra-minute variability and solar elevation.
    """
    daylight = deduplicate_readings(solar_base, "glo_avg", "glo_std", "dif_avg").filter(
        f"glo_avg BETWEEN {MIN_GLOBAL_IRRADIANCE} AND {MAX_IRRADIANCE}"
    )
    with_coordinates = with_site_coordinates(daylight, station_sites).filter(
        HAS_VALID_COORDINATES
    )
    variability_bin = "int(log2(greatest(least(glo_std / glo_avg, 1), 1e-3)))"
    return sun.with_clear_sky(sun.with_zenith(with_coordinates)).select(
        "acronym",
        "ts",
        "glo_avg",
        *named_columns(
            actual=f"if(dif_avg BETWEEN 0 AND {MAX_IRRADIANCE}, dif_avg, NULL)",
            clearness="int(25 * least(glo_avg / greatest(clearsky_ghi, 1), 2))",
            flicker=f"if(glo_std IS NULL, NULL, {variability_bin})",
            sun_height=f"int(5 * {sun.COS_ZENITH})",
        ),
    )


def build_mast_top_examples(wind_base: DataFrame) -> DataFrame:
    """Build examples of 10 m speed and hour of day, with 50 m speed as the target ``actual``."""
    target_expr = f"if(ws50_avg BETWEEN 0 AND {MAX_SPEED}, ws50_avg, NULL)"
    return (
        deduplicate_readings(wind_base, "ws10_avg", "ws50_avg")
        .filter(f"ws10_avg BETWEEN 0 AND {MAX_SPEED}")
        .select(
            "acronym",
            "ts",
            "ws10_avg",
            *named_columns(actual=target_expr, hour="hour(ts)"),
        )
    )


def _augment_with_adjacent_hours(examples: DataFrame) -> DataFrame:
    """Replicate each example to the adjacent hours, since shear changes slowly over the day."""
    return add_columns(
        examples, hour="explode(array((hour + 23) % 24, hour, (hour + 1) % 24))"
    )


DIFFUSE_IMPUTATION = ImputationSpec(
    RatioModel(
        given="glo_avg",
        levels=(
            ("clearness", "flicker", "sun_height"),
            ("clearness",),
            ("sun_height",),
        ),
        prior=0.5,
        max_ratio=1,
        min_given=MIN_GLOBAL_IRRADIANCE,
    ),
    baseline_ratio="try_divide(sum(actual), sum(glo_avg))",
)

MAST_TOP_IMPUTATION = ImputationSpec(
    RatioModel(
        given="ws10_avg",
        levels=(("acronym", "hour"), ("acronym",), ("hour",)),
        prior=SEVENTH_POWER_RATIO,
        max_ratio=5,
        min_given=1,
    ),
    baseline_ratio=f"{SEVENTH_POWER_RATIO}D",
    augment=_augment_with_adjacent_hours,
)
