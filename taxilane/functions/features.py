"""Per-ride derived values, all as native Spark expressions.

The constants are part of the published results and are kept as they are:
1.60934 km per mile (not 1.609344) and the equatorial Earth radius 6378.137 km
(not the mean radius 6371).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kilometres per mile and the Earth radius in kilometres used for distances.
KM_PER_MILE = 1.60934
EARTH_RADIUS_KM = 6378.137


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def miles_to_km(miles: Column | str) -> Column:
    return _col(miles) * F.lit(KM_PER_MILE)


def taxi_revenue(fare_amount: Column | str, tip_amount: Column | str) -> Column:
    """What the driver takes: fare plus tip; tolls, tax and surcharge are excluded."""
    return _col(fare_amount) + _col(tip_amount)


def average_speed_kmh(distance_km: Column | str, seconds: Column | str) -> Column:
    """``(km / seconds) * 3600``; NULL when the seconds are 0 or NULL."""
    return F.try_divide(_col(distance_km), _col(seconds)) * F.lit(3600)


def great_circle_km(lat1: Column | str, lon1: Column | str,
                    lat2: Column | str, lon2: Column | str) -> Column:
    """Haversine distance ``2R atan2(sqrt(a), sqrt(1 - a))`` in kilometres."""
    phi1, phi2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = F.radians(_col(lat2) - _col(lat1))
    dlmb = F.radians(_col(lon2) - _col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def hour_of_week(ts: Column | str) -> Column:
    """``dayofweek * 24 + hour`` with Sunday = 1, so values run from 24 to 191."""
    return F.dayofweek(_col(ts)) * 24 + F.hour(_col(ts))


def cyclical(value: Column | str, period: Column | float) -> tuple[Column, Column]:
    """Sine and cosine of ``2 pi value / period``."""
    p = period if isinstance(period, Column) else F.lit(float(period))
    angle = F.lit(2 * math.pi) * _col(value) / p
    return F.sin(angle), F.cos(angle)


def bin_index(value: Column | str, width: float) -> Column:
    """``floor(value / width)`` as ``bigint``: a bin number, not a lower bound."""
    return F.floor(_col(value) / F.lit(width))


def borough_pair_label(pickup: Column | str, dropoff: Column | str) -> Column:
    """``"<pickup> => <dropoff>"``, the label of an origin-destination pair."""
    return F.format_string("%s => %s", _col(pickup), _col(dropoff))
