"""Solve the direct geodesic problem on the WGS84 ellipsoid (Vincenty, 1975), accurate to 1 mm."""

import numpy as np

WGS84_SEMI_MAJOR_M = 6_378_137.0
WGS84_INVERSE_FLATTENING = 298.257223563

# Each iteration gains almost three digits, so this is enough to converge to double precision.
_STEPS = 5


def travel(
    lat: np.ndarray, azimuth: np.ndarray, distance_m: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the destination latitude and longitude offset in degrees; the arguments broadcast."""
    flattening = 1 / WGS84_INVERSE_FLATTENING
    axis_ratio = 1 - flattening
    reduced_lat = np.arctan(axis_ratio * np.tan(np.radians(lat)))
    sin_lat = np.sin(reduced_lat)
    cos_lat = np.cos(reduced_lat)
    sin_az = np.sin(np.radians(azimuth))
    cos_az = np.cos(np.radians(azimuth))

    sigma1 = np.arctan2(sin_lat, cos_lat * cos_az)
    sin_alpha = cos_lat * sin_az
    cos_sq_alpha = 1 - sin_alpha**2
    root = np.sqrt(1 + cos_sq_alpha * (1 / axis_ratio**2 - 1))
    k = (root - 1) / (root + 1)
    initial_sigma = (
        distance_m * (1 - k) / (WGS84_SEMI_MAJOR_M * axis_ratio * (1 + k * k / 4))
    )
    b = k * (1 - 3 * k * k / 8)

    sigma = initial_sigma
    for _ in range(_STEPS):
        sin_sigma = np.sin(sigma)
        cos_sigma = np.cos(sigma)
        cos_2sigma_m = np.cos(2 * sigma1 + sigma)
        cos_4sigma_m = 2 * cos_2sigma_m**2 - 1
        third_order = (
            b / 6 * cos_2sigma_m * (4 * sin_sigma**2 - 3) * (2 * cos_4sigma_m - 1)
        )
        sigma = initial_sigma + b * sin_sigma * (
            cos_2sigma_m + b / 4 * (cos_sigma * cos_4sigma_m - third_order)
        )

    dest_lat = np.arctan2(
        sin_lat * cos_sigma + cos_lat * sin_sigma * cos_az,
        axis_ratio
        * np.hypot(sin_alpha, sin_lat * sin_sigma - cos_lat * cos_sigma * cos_az),
    )
    sphere_dlon = np.arctan2(
        sin_sigma * sin_az, cos_lat * cos_sigma - sin_lat * sin_sigma * cos_az
    )
    c = flattening / 16 * cos_sq_alpha * (4 + flattening * (4 - 3 * cos_sq_alpha))
    correction = sigma + c * sin_sigma * (cos_2sigma_m + c * cos_sigma * cos_4sigma_m)
    return np.degrees(dest_lat), np.degrees(
        sphere_dlon - (1 - c) * flattening * sin_alpha * correction
    )
