-- uses: validated_trips
SELECT *, timezone('America/New_York', date_trunc('hour', tpep_pickup_datetime)) AS pickup_hour,
    isodow(tpep_pickup_datetime)::INT AS weekday, hour(tpep_pickup_datetime)::INT AS hour_of_day
FROM validated_trips
WHERE rejection_reasons = ''
