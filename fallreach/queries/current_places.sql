-- The winning record of every place in the study box (DuckDB).
WITH records AS (
    SELECT
        fsq_place_id, nullif(name, '') AS name, latitude, longitude, date_refreshed, date_closed,
        CASE WHEN fsq_category_labels IS NOT NULL
            THEN coalesce(list_aggregate(fsq_category_labels, 'string_agg', '|'), '')
        END AS labels
    FROM places
    WHERE fsq_place_id <> ''
        AND latitude BETWEEN '35.71056077182571'::DOUBLE AND '42.237869676245595'::DOUBLE
        AND longitude BETWEEN '25.283581252371732'::DOUBLE AND '45.21968507382431'::DOUBLE
)
SELECT *
FROM records
QUALIFY row_number() OVER (
    PARTITION BY fsq_place_id
    ORDER BY date_refreshed DESC NULLS LAST, date_closed DESC NULLS LAST, latitude DESC, longitude DESC,
        name DESC NULLS LAST, labels DESC NULLS LAST
) = 1
