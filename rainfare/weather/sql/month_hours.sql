SELECT timezone('America/New_York', wall_clock) AS pickup_hour, isodow(wall_clock)::INT AS weekday,
    hour(wall_clock)::INT AS hour_of_day, wall_clock::DATE AS pickup_date
FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-02-01', INTERVAL 1 HOUR) hours(wall_clock)
