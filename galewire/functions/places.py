"""Geographic coordinate helpers: great-circle distance, Web Mercator tiles and Z-order indexing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_KM = 6371.0088
Z_ORDER_BITS = 48


def great_circle_km(edge: str) -> str:
    """Build SQL for the haversine distance between an edge's endpoints."""
    haversine = f"""power(sin(radians({edge}.y2 - {edge}.y1) / 2), 2)
        + cos(radians({edge}.y1)) * cos(radians({edge}.y2)) * power(sin(radians({edge}.x2 - {edge}.x1) / 2), 2)"""
    return f"(2 * {EARTH_RADIUS_KM}D * asin(sqrt(least(greatest({haversine}, 0), 1))))"


def tile_x(lon: str, zoom: str) -> str:
    """Build SQL that converts a longitude to a fractional tile coordinate, whose floor is the tile index."""
    return f"(shiftleft(1L, {zoom}) * ({lon} + 180) / 360)"


def tile_y(lat: str, zoom: str) -> str:
    return f"(shiftleft(1L, {zoom}) * (1 - asinh(tan({lat} * pi() / 180)) / pi()) / 2)"


def z_order_index(x: str, y: str) -> Column:
    """Compute the Z-order (Morton) index. Points with a common bit prefix lie in the same square cell."""
    bits_per_axis = Z_ORDER_BITS // 2
    # Parsing the binary digits as base 4 spreads them to alternate bits for interleaving.
    spread_bits = [
        f"bigint(conv(bin(floor(least(greatest(({axis} + 256) / 512, 0) * {2**bits_per_axis}, {2**bits_per_axis - 1}))), 4, 10))"
        for axis in (x, y)
    ]
    return expr("2 * {} + {}".format(*spread_bits))
