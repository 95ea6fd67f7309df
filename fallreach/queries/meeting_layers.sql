-- How the features of every two map layers meet, in the first one's coordinate system.
-- Two shapes meet if any of their edges touch, or if a ring of one begins inside the other.
CREATE OR REPLACE TEMP MACRO side(p, q, v) AS sign((q.x - p.x) * (v.y - p.y) - (q.y - p.y) * (v.x - p.x));

WITH layers (layer, own) AS (
    VALUES ('admin_zones', 4326), ('road_segments', 3857), ('buildings', 3857), ('height_footprints', 4326)
), features AS (
    SELECT 'admin_zones' AS layer, fid AS id, geom FROM admin_zones
    UNION ALL SELECT 'road_segments', id, geom FROM road_segments
    UNION ALL SELECT 'buildings', id, geom FROM buildings
    UNION ALL SELECT 'height_footprints', ogc_fid, geom FROM height_footprints
), rings AS (
    SELECT layer, id, kind, srid, list_transform(ring, lambda v: CASE srid
        WHEN own THEN v
        WHEN 3857 THEN {x: 6378137 * radians(v.x), y: 6378137 * asinh(tan(radians(v.y)))}
        ELSE {x: degrees(v.x / 6378137), y: degrees(atan(sinh(v.y / 6378137)))} END) AS ring
    FROM (SELECT layer, id, geom.kind, unnest(flatten(geom.coords)) AS ring FROM features)
    JOIN (SELECT *, unnest([4326, 3857]) AS srid FROM layers) USING (layer)
), edges AS (
    SELECT *, least(p.x, q.x) AS west, greatest(p.x, q.x) AS east, least(p.y, q.y) AS south, greatest(p.y, q.y) AS north
    FROM (SELECT layer, id, kind, srid, unnest(ring[:-2]) AS p, unnest(ring[2:]) AS q FROM rings)
), touching AS (
    SELECT a.srid, a.layer, a.id, b.layer AS other_layer, b.id AS other_id
    FROM edges a JOIN edges b ON a.west <= b.east AND b.west <= a.east AND a.south <= b.north AND b.south <= a.north
    WHERE a.srid - b.srid = 0
      AND side(a.p, a.q, b.p) * side(a.p, a.q, b.q) <= 0 AND side(b.p, b.q, a.p) * side(b.p, b.q, a.q) <= 0
), inside AS (
    SELECT a.srid, a.layer, a.id, b.layer AS other_layer, b.id AS other_id
    FROM (SELECT DISTINCT layer, id, srid, ring[1] AS v FROM rings) a JOIN edges b ON south <= v.y AND v.y < north
    WHERE a.srid - b.srid = 0 AND kind = 3 AND side(p, q, v) = sign(q.y - p.y)
    GROUP BY 1, 2, 3, 4, 5, v HAVING count(*) % 2 = 1
), pairs AS (
    FROM touching UNION FROM inside UNION SELECT srid, other_layer, other_id, layer, id FROM inside
)
SELECT a.layer, b.layer AS other_layer, a.own AS srid, count(id) AS pair_count, count(DISTINCT id) AS matched,
       (SELECT count(*) FROM features f WHERE f.layer = a.layer) - count(DISTINCT id) AS unmatched
FROM layers a JOIN layers b ON a.layer != b.layer
LEFT JOIN pairs ON pairs.srid = a.own AND pairs.layer = a.layer AND pairs.other_layer = b.layer
GROUP BY a.layer, b.layer, a.own
