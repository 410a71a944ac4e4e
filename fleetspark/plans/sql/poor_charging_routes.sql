-- Routes whose origin has no station city (index exactly 0): their count and the first five by route, vehicle, date.
WITH s AS (
  SELECT DISTINCT City FROM charging_stations
  WHERE City IS NOT NULL AND Latitude BETWEEN -90 AND 90 AND Longitude BETWEEN -180 AND 180
    AND NOT (CAST(Latitude AS VARCHAR) LIKE '%nan') AND NOT (CAST(Longitude AS VARCHAR) LIKE '%nan')
), poor AS (
  SELECT r.* FROM fleet_routes r
  WHERE coalesce(regexp_replace(r.Start_Location, '^\s+|\s+$', '', 'g'), '') NOT IN (SELECT City FROM s)
), n AS (SELECT count(*) AS c FROM poor), top AS (
  SELECT *, row_number() OVER (ORDER BY Route_ID ASC NULLS LAST, Vehicle_ID ASC NULLS LAST, Date ASC NULLS LAST,
                               Start_Location ASC NULLS LAST, End_Location ASC NULLS LAST) AS rank
  FROM poor
)
SELECT CAST(rank AS BIGINT) AS rank, Route_ID, Vehicle_ID, Start_Location, End_Location,
       0.0::DOUBLE AS Charging_Proximity_Index, 'No Coverage (city not in station dataset)' AS CPI_Coverage_Category,
       CAST(n.c AS BIGINT) AS poor_count
FROM top CROSS JOIN n WHERE rank <= 5
