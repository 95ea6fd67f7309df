-- The least EPSG:3857 distance between zones of one level, up to 500 units, from every vertex to every edge.
CREATE OR REPLACE TEMP MACRO side(p, q, v) AS (q.x - p.x) * (v.y - p.y) - (q.y - p.y) * (v.x - p.x);
CREATE OR REPLACE TEMP MACRO along(p, q, v) AS (q.x - p.x) * (v.x - p.x) + (q.y - p.y) * (v.y - p.y);

WITH rings AS (
    SELECT fid, admin_level, list_transform(unnest(flatten(geom.coords)),
        lambda v: {x: 6378137 * radians(v.x), y: 6378137 * asinh(tan(radians(v.y)))}) AS ring
    FROM admin_zones
), edges AS (
    SELECT row_number() OVER () AS edge, *
    FROM (SELECT fid, admin_level, unnest(ring[:-2]) AS p, unnest(ring[2:]) AS q FROM rings)
), edge_to_zone AS (
    SELECT a.admin_level, a.fid, b.fid AS other,
           count(*) FILTER ((b.p.y > a.p.y) != (b.q.y > a.p.y) AND side(b.p, b.q, a.p) * (b.q.y - b.p.y) > 0) % 2 = 1
           OR bool_or(side(a.p, a.q, b.p) * side(a.p, a.q, b.q) < 0 AND side(b.p, b.q, a.p) * side(b.p, b.q, a.q) < 0)
               AS enters,
           min(CASE WHEN along(b.p, b.q, a.p) > 0 AND along(b.q, b.p, a.p) > 0
                    THEN abs(side(b.p, b.q, a.p)) / sqrt(along(b.p, b.q, b.q))
                    ELSE sqrt(along(b.p, a.p, a.p)) END) AS gap
    FROM edges a JOIN edges b ON a.admin_level = b.admin_level AND a.fid != b.fid
    GROUP BY 1, 2, 3, a.edge
)
SELECT admin_level, least(fid, other) AS fid, greatest(fid, other) AS other_fid, min(if(enters, 0, gap)) AS distance
FROM edge_to_zone
GROUP BY 1, 2, 3 HAVING distance <= 500
