-- The closed rings 2 km around sites, by Legendre's series for a short geodesic on WGS84.
-- u and v are the way north and east, in radii of curvature.
WITH sites AS (
    SELECT 'centroid' AS layer, id, site_lat, site_lon FROM centroid_sites
    UNION ALL
    SELECT 'institution', id, site_lat, site_lon FROM institution_sites
), corners AS (
    SELECT
        *,
        unnest(range(21)) AS nth,
        0.0066943799901413165::DOUBLE AS e2,
        radians(site_lat) AS phi
    FROM sites
), terms AS (
    SELECT
        *,
        tan(phi) AS t,
        e2 / (1 - e2) * cos(phi) ^ 2 AS eta2,
        2000 / 6378137 * sqrt(1 - e2 * sin(phi) ^ 2) AS arc,
        arc * cos(radians(18 * (nth % 20))) AS u,
        arc * sin(radians(18 * (nth % 20))) AS v
    FROM corners
), reached AS (
    SELECT
        *,
        site_lon + degrees(
            v + t * u * v + ((1 + 3 * t * t + eta2) * u * u * v - t * t * v ^ 3) / 3
        ) / cos(phi) AS x,
        site_lat + (1 + eta2) * degrees(
            u - t * v * v / 2 - 1.5 * eta2 * t * u * u - u ^ 3 * eta2 * (1 - t * t) / 2
            - u * v * v * (1 + 3 * t * t + eta2 - 9 * eta2 * t * t) / 6
        ) AS y
    FROM terms
)
SELECT layer, id, nth, if(abs(x) > 180, x - 360 * sign(x), x) AS x, y FROM reached
