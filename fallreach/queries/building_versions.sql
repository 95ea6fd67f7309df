-- Every version of every building, with its period of validity in UTC (DuckDB).
WITH events AS (
    SELECT id AS building_id, NULL::BIGINT AS edit_id, NULL::TIMESTAMP AS valid_from, false AS deleted, height
    FROM buildings
    UNION ALL
    SELECT building_id, edit_id, make_timestamp(epoch_us(edited_at)), edit_type = 'delete', height
    FROM building_edits
    QUALIFY row_number() OVER (PARTITION BY building_id, edited_at ORDER BY edit_id DESC) = 1
),
periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY building_id ORDER BY valid_from NULLS FIRST) AS valid_to
    FROM events
)
SELECT
    building_id,
    (row_number() OVER (PARTITION BY building_id ORDER BY valid_from NULLS FIRST))::INTEGER AS version_no,
    edit_id, valid_from, valid_to, height
FROM periods
WHERE NOT deleted
