-- uses: accepted_trips, month_weather
SELECT pickup_hour, w.weekday, w.hour_of_day, count(pickup_time) AS trip_count,
    coalesce(sum(total_amount), 0) AS total_amount, temperature_2m, precipitation, weather_category
FROM month_weather w LEFT JOIN accepted_trips USING (pickup_hour)
GROUP BY ALL
