-- Each shape with the coordinates of records and messages that it covers: those on an edge, and
-- those from which a ray to the east crosses an odd number of edges.
WITH places AS (
    SELECT lat, lon FROM points
    UNION
    SELECT lat, lon FROM messages WHERE isfinite(lat + lon) AND abs(lat) <= 90 AND abs(lon) <= 180
), banded AS (
    SELECT *, unnest(generate_series(floor(y1)::BIGINT, floor(y2)::BIGINT)) AS band
    FROM layer_edges
), rays AS (
    SELECT
        *,
        if(wraps AND lon < 0, lon + 360, lon) AS x,
        (x2 - x1) * (lat - y1) - (x - x1) * (y2 - y1) AS side
    FROM banded JOIN places ON band = floor(lat)
    WHERE lat BETWEEN y1 AND y2 AND x BETWEEN west AND greatest(x1, x2)
        -- A ring that only touches the antimeridian has no piece on the other side.
        AND (NOT wraps OR if(lon < 0, east > 180, west < 180))
)
SELECT layer, id, lat, lon
FROM rays
GROUP BY ALL
HAVING bool_or(side = 0 AND x >= least(x1, x2)) OR count_if(side > 0 AND lat < y2) % 2 = 1
