-- uses: city_trips_enriched
WITH dated AS (
    SELECT trip_id, city, local_pickup::DATE AS local_date, coalesce(t.currency, c.currency) AS paid_in, total_amount
    FROM valid_fleet_trips t JOIN city_trips_enriched USING (trip_id, city) JOIN cities c USING (city)
    WHERE local_pickup IS NOT NULL
), priced AS (
    SELECT *,
        if(paid_in = 'USD', 1, (
            SELECT arg_max(usd_per_unit, rate_date) FROM fx_rates
            WHERE currency = paid_in AND rate_date <= local_date AND isfinite(usd_per_unit) AND usd_per_unit > 0
        )) AS rate,
        (
            SELECT sum(e.total_amount) FROM first_deliveries e
            WHERE event_type = 'refund' AND e.trip_id = d.trip_id AND isfinite(e.total_amount)
        ) AS refunded
    FROM dated d
)
SELECT city, local_date, count(*) AS trip_count, count(*) - count(rate) AS unconverted_trips,
    coalesce(sum(total_amount * rate), 0) AS revenue_usd, coalesce(sum(refunded * rate), 0) AS refunds_usd
FROM priced
GROUP BY ALL
