"""The taxi grid: 0.03-degree cells in 32-bit float arithmetic.

Per axis, index = trunc((v - origin) * 10000) div 300, both steps rounding
toward zero, so the cell next to the origin on either side is index 0 (the
origin cell is twice as wide). Centre = origin + (300 * index + 150) / 10000.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LON_ORIGIN = 120.0
LAT_ORIGIN = 30.0
CELL_UNITS = 300  # 0.03 degrees in units of 1e-4 degrees
SCALE = 10000.0

# Compass code of a cell move, indexed by (sign(dx) + 1) * 3 + (sign(dy) + 1):
# 0 W, 1 NW, 2 N, 3 NE, 4 E, 5 SE, 6 S, 7 SW, and 0 when the cell is unchanged.
COMPASS_BY_SIGNS = [7, 0, 1, 6, 0, 2, 5, 4, 3]

SLOT_CHANGE_CODE = 8


def cell_index(value: Column, origin: float) -> Column:
    scaled = (value.cast("float") - F.lit(origin).cast("float")) * F.lit(SCALE).cast(
        "float"
    )
    # int cast truncates toward zero; so does the cast after the division
    return (scaled.cast("int") / F.lit(CELL_UNITS)).cast("int")


def lon_index(lon: Column) -> Column:
    return cell_index(lon, LON_ORIGIN)


def lat_index(lat: Column) -> Column:
    return cell_index(lat, LAT_ORIGIN)


def cell_centre(index: Column, origin: float) -> Column:
    return F.round(F.lit(origin) + (F.lit(CELL_UNITS) * index + 150) / F.lit(SCALE), 3)


def compass(dx: Column, dy: Column) -> Column:
    """Compass code of a move by the signs of the index changes."""
    codes = F.array(*[F.lit(c) for c in COMPASS_BY_SIGNS])
    pos = (F.signum(dx).cast("int") + 1) * 3 + (F.signum(dy).cast("int") + 1)
    return F.get(codes, pos)
