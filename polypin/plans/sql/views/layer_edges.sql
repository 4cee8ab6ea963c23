-- The edges of all layers, pointing upwards. A ring that wraps across the antimeridian is drawn on
-- beyond 180 degrees; one around a pole is left out.
WITH vertices AS (
    SELECT layer, id, nth, x, y FROM buffer_vertices
    UNION ALL
    SELECT 'hex' || res, cell_id, ord, lon, lat FROM hex_vertices WHERE centroid = 0
), stepped AS (
    SELECT *, abs(x - lag(x) OVER (PARTITION BY layer, id ORDER BY nth)) > 180 AS jumps
    FROM vertices
), rings AS (
    SELECT
        layer, id, bool_or(jumps) AS wraps,
        if(wraps, list({y: y, x: if(x < 0, x + 360, x)} ORDER BY nth),
                  list({y: y, x: x} ORDER BY nth)) AS ring
    FROM stepped GROUP BY layer, id HAVING count_if(jumps) % 2 = 0
    UNION ALL
    SELECT layer, id, false, ring FROM outline_rings
), paired AS (
    SELECT layer, id, wraps, unnest(ring[:-2]) AS tail, unnest(ring[2:]) AS head FROM rings
)
SELECT
    layer, id, wraps,
    least(tail, head).x AS x1, least(tail, head).y AS y1,
    greatest(tail, head).x AS x2, greatest(tail, head).y AS y2,
    min(tail.x) OVER (PARTITION BY layer, id) AS west,
    max(tail.x) OVER (PARTITION BY layer, id) AS east
FROM paired
