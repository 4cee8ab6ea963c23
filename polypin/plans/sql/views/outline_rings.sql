-- The rings of the readable outlines in the layers 'country', 'county' and 'protected'.
WITH outlines AS (
    SELECT admin_level AS layer, admin_id AS id, wkt FROM admin_areas
    UNION ALL
    SELECT 'protected', area_id, wkt FROM protected_areas
), reduced AS (
    -- Each position becomes '@', and then each ring '#'.
    SELECT
        *,
        '[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?' AS number,
        regexp_replace(regexp_replace(wkt, number || '\s+' || number, '@', 'g'), '\s', '', 'g')
            AS marked,
        upper(regexp_replace(marked, '\(@(,@)*\)', '#', 'g')) AS skeleton
    FROM outlines
), bodies AS (
    SELECT layer, id, unnest(regexp_extract_all(wkt, '\(([^()]+)\)', 1)) AS body
    FROM reduced
    WHERE regexp_full_match(skeleton, 'POLYGON\(#(,#)*\)|MULTIPOLYGON\(\(#(,#|\),\(#)*\)\)')
), parsed AS (
    SELECT layer, id, [
        {
            y: try_cast(regexp_extract_all(pair, '\S+')[2] AS DOUBLE),
            x: try_cast(regexp_extract_all(pair, '\S+')[1] AS DOUBLE)
        }
        FOR pair IN string_split(body, ',')
    ] AS ring
    FROM bodies
)
SELECT layer, id, ring FROM parsed
QUALIFY bool_and(
    len(ring) >= 4 AND ring[1] = ring[-1]
    AND list_bool_and([abs(p.x) <= 180 AND abs(p.y) <= 90 FOR p IN ring])
) OVER (PARTITION BY layer, id)
