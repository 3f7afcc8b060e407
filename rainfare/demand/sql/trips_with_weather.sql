-- uses: accepted_trips, month_weather
SELECT * FROM accepted_trips LEFT JOIN month_weather USING (pickup_hour, pickup_date, weekday, hour_of_day)
