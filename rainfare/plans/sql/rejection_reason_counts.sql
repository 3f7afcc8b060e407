-- uses: judged_trips, weather_lines
WITH inputs AS (
    SELECT source_table, rejection_reasons FROM judged_trips WHERE policy = 'standard'
    UNION ALL
    SELECT 'weather_files', rejection_reasons FROM weather_lines
), totals AS (
    SELECT source_table, count(*) AS raw_rows, count(*) FILTER (rejection_reasons = '') AS accepted_rows,
        count(*) FILTER (rejection_reasons <> '') AS rejected_rows
    FROM inputs
    GROUP BY ALL
)
SELECT source_table, reason, count(*) AS flagged_rows, raw_rows, accepted_rows, rejected_rows
FROM (SELECT source_table, unnest(string_split(rejection_reasons, ',')) AS reason FROM inputs)
JOIN totals USING (source_table)
WHERE reason <> ''
GROUP BY ALL
