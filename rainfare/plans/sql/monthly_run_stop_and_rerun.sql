-- uses: validated_trips, weather_gate_verdicts
WITH runs AS (
    SELECT run_number, series, coalesce(verdict, 'empty') AS verdict,
        (SELECT count(*) FROM validated_trips WHERE rejection_reasons <> '') AS own_trips,
        (SELECT count(*) FROM weather_lines l WHERE l.series = r.series AND rejection_reasons <> '') AS own_lines
    FROM (
        VALUES (1, 'nyc_archive'), (2, 'nyc_legacy'), (3, 'nyc_provisional'), (4, 'nyc_revised'), (5, 'nyc_archive')
    ) r(run_number, series)
    LEFT JOIN weather_gate_verdicts USING (series)
)
SELECT run_number, series, verdict,
    coalesce(arg_max(own_trips, run_number) FILTER (verdict = 'pass') OVER so_far, 0) AS stored_rejected_trips,
    coalesce(arg_max(own_lines, run_number) FILTER (verdict = 'pass') OVER so_far, 0) AS stored_rejected_weather
FROM runs
WINDOW so_far AS (ORDER BY run_number)
