-- uses: judged_trips
SELECT reason, count(*) FILTER (policy = 'standard') AS standard_count,
    count(*) FILTER (policy = 'relaxed') AS relaxed_count, relaxed_count - standard_count AS count_change
FROM (SELECT *, unnest(string_split(rejection_reasons, ',')) AS reason FROM judged_trips)
WHERE source_table = 'taxi_trips' AND policy IN ('standard', 'relaxed') AND reason <> ''
GROUP BY reason
