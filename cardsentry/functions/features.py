"""Per-row feature expressions that combine a row with its card's profile."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def amount_z_score(amount: Column, mean: Column, stddev: Column) -> Column:
    """(amount - mean) / stddev; 0 when the deviation is 0 or NULL."""
    return (F.when(F.coalesce(stddev, F.lit(0.0)) == 0, F.lit(0.0))
            .otherwise((amount - mean) / stddev))


def is_different_city(city: Column, home_city: Column) -> Column:
    """City differs from the card's most frequent one; false if either is NULL."""
    return F.coalesce(city != home_city, F.lit(False))


def is_new_max_amount(amount: Column, previous_max: Column) -> Column:
    """Strictly above the earlier maximum (0 when none); false for NULL amounts."""
    return F.coalesce(amount > F.coalesce(previous_max, F.lit(0.0)), F.lit(False))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance between two points given in degrees."""
    rad = math.pi / 180.0
    dlat = (lat2 - lat1) * rad
    dlon = (lon2 - lon1) * rad
    a = (F.pow(F.sin(dlat / 2), 2)
         + F.cos(lat1 * rad) * F.cos(lat2 * rad) * F.pow(F.sin(dlon / 2), 2))
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))
