SELECT station_name, count(DISTINCT station_id)::BIGINT AS n_stations,
       list_sort(list_distinct(list(station_id))) AS station_ids
FROM station_staging
WHERE station_name IS NOT NULL
GROUP BY station_name
HAVING count(DISTINCT station_id) >= 2
