-- The edits that at least double or halve a building's previous height (DuckDB).
WITH readings AS (
    SELECT NULL AS edit_id, id AS building_id, NULL AS editor_id, NULL AS edited_at, height FROM buildings
    UNION
    SELECT edit_id, building_id, editor_id, edited_at, height FROM building_edits WHERE edit_type <> 'delete'
)
SELECT
    edit_id, building_id, editor_id,
    lag(height) OVER (PARTITION BY building_id ORDER BY edited_at NULLS FIRST, edit_id) AS previous_height,
    height
FROM readings
WHERE isfinite(height) AND height > 0
QUALIFY height >= 2 * previous_height OR 2 * height <= previous_height
