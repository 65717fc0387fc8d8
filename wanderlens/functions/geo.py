"""Great-circle distance and point validity as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius used by every distance in the analysis, in kilometres.
EARTH_RADIUS_KM = 6372.8


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(
    lat1: Column | str,
    lon1: Column | str,
    lat2: Column | str,
    lon2: Column | str,
    radius_km: float = EARTH_RADIUS_KM,
) -> Column:
    """Great-circle distance in km between two points given in degrees.

    a = sin²(Δφ/2) + cos φ1 · cos φ2 · sin²(Δλ/2), clamped to [0, 1] so that
    rounding near antipodes cannot produce NaN; d = 2R · atan2(√a, √(1 − a)).
    """
    if all(isinstance(c, str) for c in (lat1, lon1, lat2, lon2)):
        return F.expr(_haversine_sql(lat1, lon1, lat2, lon2, radius_km))
    lat1, lon1, lat2, lon2 = map(_col, (lat1, lon1, lat2, lon2))
    dphi = F.radians(lat2 - lat1)
    dlam = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(
        F.sin(dlam / 2), 2
    )
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    # The clamp skips nulls and NaN, so the sum of the inputs brings them back.
    known = F.lit(0.0) * (lat1 + lon1 + lat2 + lon2)
    return F.nanvl(F.lit(2.0 * radius_km) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a)) + known, F.lit(None).cast("double"))


def _haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str, radius_km: float) -> str:
    """The same formula as one SQL expression (one call into the JVM instead of dozens)."""
    q = [f"`{c}`" for c in (lat1, lon1, lat2, lon2)]
    a = (
        f"least(greatest(pow(sin(radians({q[2]} - {q[0]}) / 2), 2) + cos(radians({q[0]})) * cos(radians({q[2]}))"
        f" * pow(sin(radians({q[3]} - {q[1]}) / 2), 2), 0.0D), 1.0D)"
    )
    known = f"0.0D * ({' + '.join(q)})"
    return f"nanvl({2.0 * radius_km!r}D * atan2(sqrt({a}), sqrt(1.0D - {a})) + {known}, cast(null as double))"


def valid_point(lat: Column | str = "lat", lon: Column | str = "lon") -> Column:
    """True for a non-null, finite point with |lat| <= 90 and |lon| <= 180."""
    lat, lon = _col(lat), _col(lon)
    return (
        lat.isNotNull()
        & lon.isNotNull()
        & ~F.isnan(lat)
        & ~F.isnan(lon)
        & (F.abs(lat) <= 90.0)
        & (F.abs(lon) <= 180.0)
    )
