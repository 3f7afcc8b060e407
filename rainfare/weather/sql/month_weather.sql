-- uses: month_hours, usable_city_weather
SELECT h.*, at_start.temperature_2m, at_start.weather_code,
    at_end.observed_at - INTERVAL 1 HOUR AS precipitation_interval_start, at_end.precipitation,
    coalesce(at_end.category, 'Unknown') AS weather_category,
    coalesce(at_start.category, 'Unknown') AS same_stamp_category
FROM month_hours h
LEFT JOIN usable_city_weather at_start ON at_start.city = 'new_york' AND at_start.observed_at = pickup_hour
LEFT JOIN usable_city_weather at_end ON at_end.city = 'new_york' AND at_end.observed_at = pickup_hour + INTERVAL 1 HOUR
