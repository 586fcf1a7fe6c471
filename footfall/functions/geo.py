"""Geospatial distance and speed expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0
# Maximum plausible travel speeds by air and by rail.
AIRPLANE_KMH = 900.0
TRAIN_KMH = 400.0


def haversine_km(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Return the great-circle distance between points in degrees. Null on null input, never NaN."""
    lat1, lon1, lat2, lon2 = map(as_column, (lat1, lon1, lat2, lon2))
    lat_term = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    haversine = lat_term + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * lon_term
    clamped = F.least(F.greatest(haversine, F.lit(0.0)), F.lit(1.0))
    has_coordinates = (lat1 + lon1 + lat2 + lon2).isNotNull()
    return F.when(has_coordinates, 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(clamped)))


def exceeds_speed_limit(
    km: ColumnOrName, hours: ColumnOrName, limit_kmh: float
) -> Column:
    """Check if speed exceeds the limit. True for movement in zero time, false for null distance."""
    return F.coalesce(as_column(km) > as_column(hours) * limit_kmh, F.lit(False))
