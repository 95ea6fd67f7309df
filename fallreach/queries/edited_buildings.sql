-- The buildings that remain after all edits, with their area (DuckDB).
WITH deciding AS (
    SELECT * FROM building_edits
    QUALIFY row_number() OVER (PARTITION BY building_id ORDER BY edited_at DESC, edit_id DESC) = 1
),
remaining AS (
    SELECT id, building_type, height, geom.coords AS coords, NULL::BIGINT AS last_edit_id
    FROM buildings
    WHERE id NOT IN (SELECT building_id FROM deciding)
    UNION ALL
    SELECT building_id, building_type, height, geom.coords, edit_id FROM deciding WHERE edit_type <> 'delete'
)
SELECT
    id, building_type, height,
    list_sum(flatten([
        [
            if(number = 1, 0.5, -0.5) * abs(list_sum([
                (ring[i].x - ring[1].x) * (ring[i + 1].y - ring[i - 1].y) FOR i IN range(2, len(ring))
            ]))
            FOR ring, number IN member
        ]
        FOR member IN coords
    ])) AS area,
    last_edit_id
FROM remaining
