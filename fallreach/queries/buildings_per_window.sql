-- The buildings whose bounding box meets each district's EPSG:3857 bounding box (DuckDB).
WITH windows AS (
    SELECT
        fid,
        6378137 * radians(min(v.x)) AS xmin,
        6378137 * asinh(tan(radians(min(v.y)))) AS ymin,
        6378137 * radians(max(v.x)) AS xmax,
        6378137 * asinh(tan(radians(max(v.y)))) AS ymax
    FROM (SELECT fid, unnest(flatten(flatten(geom.coords))) AS v FROM admin_zones WHERE admin_level = 6)
    GROUP BY fid
),
boxes AS (
    SELECT id, height, min(v.x) AS xmin, min(v.y) AS ymin, max(v.x) AS xmax, max(v.y) AS ymax
    FROM (SELECT id, height, unnest(flatten(flatten(geom.coords))) AS v FROM buildings)
    GROUP BY id, height
)
SELECT fid, count(id) AS building_count, max(height) FILTER (isfinite(height) AND height >= 0) AS max_height
FROM windows w
LEFT JOIN boxes b ON b.xmin <= w.xmax AND w.xmin <= b.xmax AND b.ymin <= w.ymax AND w.ymin <= b.ymax
GROUP BY fid
