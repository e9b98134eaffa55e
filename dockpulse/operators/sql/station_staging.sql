SELECT * FROM station_staging
