-- Totals per country of the place records in the study box (DuckDB).
SELECT
    nullif(country, '') AS country,
    count(*) AS row_count,
    count(DISTINCT nullif(fsq_place_id, '')) AS place_ids,
    count(date_closed) AS closed_count,
    coalesce(sum(len(fsq_category_labels)), 0)::BIGINT AS label_count,
    coalesce(sum(length(name)), 0)::BIGINT AS name_chars,
    min(longitude) AS west,
    min(latitude) AS south,
    max(longitude) AS east,
    max(latitude) AS north
FROM places
WHERE latitude BETWEEN '35.71056077182571'::DOUBLE AND '42.237869676245595'::DOUBLE
    AND longitude BETWEEN '25.283581252371732'::DOUBLE AND '45.21968507382431'::DOUBLE
GROUP BY 1
