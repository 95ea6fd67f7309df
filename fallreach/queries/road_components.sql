-- The connected pieces of the drivable network, by passing the lowest id along junctions (DuckDB).
WITH RECURSIVE vertices AS (
    SELECT DISTINCT id, unnest(flatten(flatten(geom.coords))) AS vertex
    FROM road_segments
    WHERE class = 'highway' AND highway NOT IN ('', 'cycleway', 'footway', 'pedestrian', 'steps')
),
links AS (
    SELECT DISTINCT a.id AS a, b.id AS b FROM vertices a JOIN vertices b USING (vertex)
),
reached AS (
    SELECT a AS road_id, a AS origin FROM links GROUP BY a HAVING a = min(b)
    UNION
    SELECT b, origin FROM reached JOIN links ON a = road_id WHERE b > origin
),
named AS (
    SELECT road_id, min(origin) AS component_id FROM reached GROUP BY road_id
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM named
