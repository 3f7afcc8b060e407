-- uses: weather_conflict_resolution
SELECT series, refused_files,
    (SELECT count(*) FROM weather_lines l WHERE l.series = f.series AND rejection_reasons <> '') AS quarantined_lines,
    count(observed_at) AS stored_hours, count(*) FILTER (precipitation > 0) AS wet_hours,
    coalesce(sum(precipitation), 0) AS total_precipitation, max(observed_at) AS last_observed_at
FROM (SELECT series, count(*) FILTER (NOT passes) AS refused_files FROM split_exports GROUP BY series) f
LEFT JOIN weather_conflict_resolution USING (series)
GROUP BY f.series, refused_files
