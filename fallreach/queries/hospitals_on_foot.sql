-- The hospital sites within 1,000 m of each position of open places, measured in that position's UTM zone.
CREATE OR REPLACE TEMP MACRO isometric(lat) AS
    asinh(tan(radians(lat))) - 0.08181919084262149::DOUBLE * atanh(0.08181919084262149::DOUBLE * sin(radians(lat)));
CREATE OR REPLACE TEMP MACRO on_plane(u, w) AS {
    x: 6364902.166165 * (u + 8.377318206e-4 * cos(2 * w) * sinh(2 * u) + 7.608528e-7 * cos(4 * w) * sinh(4 * u)
                           + 1.1976e-9 * cos(6 * w) * sinh(6 * u)),
    y: 6364902.166165 * (w + 8.377318206e-4 * sin(2 * w) * cosh(2 * u) + 7.608528e-7 * sin(4 * w) * cosh(4 * u)
                           + 1.1976e-9 * sin(6 * w) * cosh(6 * u))};
CREATE OR REPLACE TEMP MACRO transverse(east, lat) AS
    on_plane(atanh(sin(radians(east)) / cosh(isometric(lat))), atan2(sinh(isometric(lat)), cos(radians(east))));

WITH spots AS (
    SELECT longitude, latitude, floor((longitude + 180) / 6) * 6 - 177 AS meridian, count(*) AS records,
           bool_or(list_contains(fsq_category_labels, 'Health > Hospital')) AS is_site
    FROM places
    WHERE date_closed IS NULL AND abs(longitude) <= 180 AND abs(latitude) <= 90 AND longitude != 0 AND latitude != 0
    GROUP BY 1, 2
), pairs AS (
    SELECT a.longitude, a.latitude, transverse(a.longitude - a.meridian, a.latitude) AS p,
           transverse(b.longitude - a.meridian, b.latitude) AS q
    FROM spots a JOIN spots b ON b.is_site AND b.latitude BETWEEN a.latitude - 0.01 AND a.latitude + 0.01
    WHERE abs(sin(radians(a.longitude - b.longitude) / 2)) * cos(radians(a.latitude)) < 0.001
), served AS (
    SELECT longitude, latitude, count(*) AS sites, min(metres) AS nearest_m
    FROM (SELECT *, sqrt(pow(p.x - q.x, 2) + pow(p.y - q.y, 2)) AS metres FROM pairs)
    WHERE metres <= 1000
    GROUP BY 1, 2
)
SELECT longitude, latitude, records, coalesce(sites, 0) AS sites, nearest_m
FROM spots LEFT JOIN served USING (longitude, latitude)
