"""Solar position and clear-sky irradiance models.

Position follows Michalsky (1988), refraction Saemundsson (1986), air mass Kasten and Young (1989),
Earth-Sun distance Spencer (1971) and irradiance Ineichen and Perez (2002). The numeric
coefficients in the formulas come from those papers. Angles are in degrees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from stationlake.functions.sql import add_columns, prevent_pushdown
from stationlake.functions.times import seconds_between
from stationlake.operators.sites import HAS_VALID_COORDINATES

SOLAR_CONSTANT = 1366.1
DEFAULT_TURBIDITY = 3
CLEAR_SKY_COLUMNS = ("clearsky_ghi", "clearsky_dni", "clearsky_dhi")

COS_ZENITH = "cos(radians(zenith))"

# Expected global irradiance, derived from the diffuse and direct measurements.
COMPONENT_SUM = f"(dif_avg + dir_avg * {COS_ZENITH})"


def _derive_columns(df: DataFrame, *projections: dict[str, str]) -> DataFrame:
    """Apply dependent projections in order, keeping the input columns and the last projection's."""
    passthrough_columns = [name for name in df.columns if name not in projections[-1]]
    for exprs in projections:
        df = add_columns(df, **exprs)
    return df.select(*passthrough_columns, *projections[-1])


def with_zenith(df: DataFrame) -> DataFrame:
    """Add the true solar ``zenith`` angle at ``ts``; null unless the coordinates are valid."""
    days_since_j2000 = (
        seconds_between("TIMESTAMP_NTZ '2000-01-01 12:00:00'", "ts") + " / 86400"
    )
    mean_anomaly = "radians(357.528 + 0.9856003 * _days)"
    ecliptic_lon = f"280.460 + 0.9856474 * _days + 1.915 * sin({mean_anomaly}) + 0.020 * sin(2 * {mean_anomaly})"
    sidereal_angle = (
        "15 * (6.697375 + 0.0657098242 * _days + 24 * pmod(_days + 0.5, 1))"
    )
    # Dot product of the sun and zenith unit vectors, in equatorial coordinates.
    cos_zenith = """
        sin(radians(latitude)) * sin(_obliquity) * sin(_ecliptic) + cos(radians(latitude))
        * (cos(_meridian) * cos(_ecliptic) + sin(_meridian) * cos(_obliquity) * sin(_ecliptic))"""
    zenith = f"if({HAS_VALID_COORDINATES}, degrees(acos(greatest(-1, least(1, {cos_zenith})))), NULL)"
    return _derive_columns(
        df,
        {"_days": days_since_j2000},
        {
            "_ecliptic": f"radians({ecliptic_lon})",
            "_obliquity": "radians(23.439 - 4e-7 * _days)",
            "_meridian": f"radians({sidereal_angle} + longitude)",
        },
        {"zenith": prevent_pushdown(zenith)},
    )


def _relative_pressure(altitude: str) -> str:
    return f"exp(-({altitude}) / 8434.5D)"


def refracted_zenith(altitude: str = "0") -> str:
    """Return SQL for the apparent zenith angle, corrected for atmospheric refraction."""
    elevation = "(90 - zenith)"
    refraction = (
        f"1.02 / (60 * tan(radians({elevation} + 10.3 / ({elevation} + 5.11))))"
    )
    return f"zenith - if({elevation} > -0.833, {_relative_pressure(altitude)} * {refraction}, 0)"


def _air_mass(altitude: str) -> str:
    relative_air_mass = (
        f"1 / ({COS_ZENITH} + 0.50572 * pow(96.07995 - zenith, -1.6364))"
    )
    return (
        f"if(zenith < 90, {_relative_pressure(altitude)} * {relative_air_mass}, NULL)"
    )


def extraterrestrial_irradiance() -> str:
    """Return SQL for the top-of-atmosphere irradiance on the date of ``ts``."""
    day_angle = "radians(360 * (dayofyear(ts) - 1) / 365)"
    return f"""({SOLAR_CONSTANT} * (1.00011 + 0.034221 * cos({day_angle}) + 0.00128 * sin({day_angle})
        + 0.000719 * cos(2 * {day_angle}) + 0.000077 * sin(2 * {day_angle})))"""


def _altitude_factor(altitude: str) -> str:
    return f"exp(-({altitude}) / 8000)"


def _clear_sky_beam_coefficient(altitude: str) -> str:
    return f"(0.664 + 0.163 / {_altitude_factor(altitude)})"


def with_clear_sky(
    df: DataFrame, altitude: str = "0", turbidity: str = str(DEFAULT_TURBIDITY)
) -> DataFrame:
    """Add global, direct and diffuse clear-sky irradiance: 0 at night, null if ``zenith`` is null.

    ``altitude`` (in metres) and the Linke ``turbidity`` are SQL expressions. A DataFrame that
    already has a clear-sky column is returned unchanged.
    """
    if set(CLEAR_SKY_COLUMNS) & {name.lower() for name in df.columns}:
        return df
    altitude_factor = _altitude_factor(altitude)
    attenuation = f"({altitude_factor} + exp(-({altitude}) / 1250) * ({turbidity} - 1))"
    ghi = f"""(0.868 + 5.09e-5 * ({altitude})) * _top * {COS_ZENITH}
        * exp(-(0.0387 + 3.92e-5 * ({altitude})) * _air_mass * {attenuation})"""
    dni = f"""least(
        {_clear_sky_beam_coefficient(altitude)} * _top * exp(-0.09 * _air_mass * ({turbidity} - 1)),
        _global * (1 - (0.1 - 0.2 * exp(-({turbidity}))) / (0.1 + 0.882 / {altitude_factor}))
        / {COS_ZENITH})"""
    daytime_exprs = ("_global", "_beam", f"_global - _beam * {COS_ZENITH}")
    return _derive_columns(
        df,
        {"_top": extraterrestrial_irradiance(), "_air_mass": _air_mass(altitude)},
        {"_global": ghi},
        {"_beam": dni},
        {
            name: f"if(zenith >= 90, 0, {expr})"
            for name, expr in zip(CLEAR_SKY_COLUMNS, daytime_exprs)
        },
    )


def implied_turbidity(dni: str, altitude: str = "0") -> str:
    """Return SQL for the Linke turbidity at which the model gives this direct normal irradiance."""
    optical_depth = f"ln({_clear_sky_beam_coefficient(altitude)} * {extraterrestrial_irradiance()}) - ln({dni})"
    return f"(1 + try_divide({optical_depth}, 0.09 * {_air_mass(altitude)}))"
