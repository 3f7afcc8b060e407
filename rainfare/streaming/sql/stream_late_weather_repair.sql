-- uses: city_trips_enriched
SELECT trip_id, city, local_pickup::DATE AS local_date,
    if(pickup_hour >= '2024-01-15 00:00:00Z' AND pickup_hour < '2024-01-22 00:00:00Z', NULL, temperature_2m)
        AS temperature_before,
    if(pickup_hour >= '2024-01-14 23:00:00Z' AND pickup_hour < '2024-01-21 23:00:00Z', 'Unknown', weather_category)
        AS category_before,
    temperature_2m, precipitation, weather_category
FROM city_trips_enriched
