"""Geospatial expressions for latitude and longitude in degrees."""

EARTH_RADIUS_KM = 6371


def is_valid_point(lat: str, lng: str) -> str:
    """Check that coordinates are in range and not (0, 0), which geocoders return on failure."""
    return f"(abs({lat}) <= 90 AND abs({lng}) <= 180 AND ({lat} != 0 OR {lng} != 0))"


def distance_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> str:
    """Compute the haversine great-circle distance; null if any coordinate is null."""
    haversine = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2)"
        f" + cos(radians({lat_a})) * cos(radians({lat_b}))"
        f" * pow(sin(radians({lng_b} - {lng_a}) / 2), 2)"
    )
    # Clamp to 1: rounding can exceed it for antipodal points. ``least`` would turn null into 1.
    return f"({2 * EARTH_RADIUS_KM} * asin(sqrt(if({haversine} > 1, 1, {haversine}))))"
