-- What the edits do to each building of the snapshot or of the result, with the state that is left (DuckDB).
WITH deciding AS (
    SELECT * FROM building_edits
    QUALIFY row_number() OVER (PARTITION BY building_id ORDER BY edited_at DESC, edit_id DESC) = 1
), earlier AS (
    SELECT id, building_type, if(isfinite(height), height, NULL) AS height, geom.kind, geom.coords FROM buildings
), later AS (
    SELECT * FROM earlier WHERE id NOT IN (SELECT building_id FROM deciding)
    UNION ALL
    SELECT building_id, building_type, if(isfinite(height), height, NULL), geom.kind, geom.coords
    FROM deciding WHERE edit_type <> 'delete'
)
SELECT
    coalesce(later.id, earlier.id) AS id,
    CASE WHEN earlier.id IS NULL THEN 'added' WHEN later.id IS NULL THEN 'removed'
         WHEN earlier IS NOT DISTINCT FROM later THEN 'kept' ELSE 'changed' END AS change,
    later.building_type, later.height, coalesce(len(flatten(flatten(later.coords))), 0)::INTEGER AS vertex_count
FROM earlier FULL JOIN later ON earlier.id = later.id
