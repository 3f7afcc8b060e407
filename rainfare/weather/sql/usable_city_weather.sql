SELECT *, if(precipitation > 0, 'Precipitation', 'No precipitation') AS category
FROM city_weather
WHERE isfinite(temperature_2m) AND isfinite(precipitation) AND precipitation >= 0
