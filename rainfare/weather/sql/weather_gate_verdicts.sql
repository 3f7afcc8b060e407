-- uses: weather_calendar_gaps, weather_duplicate_hours
WITH files AS (
    SELECT series, count(*) AS file_count, count(*) FILTER (NOT passes) AS bad_header_files
    FROM split_exports
    GROUP BY series
), counts AS (
    SELECT *,
        (SELECT count(*) FROM accepted_weather_lines x WHERE x.series = f.series) AS accepted_lines,
        (SELECT count(*) FROM weather_calendar_gaps x WHERE x.series = f.series) AS calendar_gaps,
        (SELECT count(*) FROM weather_duplicate_hours x WHERE x.series = f.series) AS duplicate_hours
    FROM files f
)
SELECT *, CASE WHEN bad_header_files > 0 THEN 'bad_header' WHEN accepted_lines = 0 THEN 'empty'
    WHEN calendar_gaps > 0 THEN 'calendar_gap' WHEN duplicate_hours > 0 THEN 'duplicate_hour' ELSE 'pass' END AS verdict
FROM counts
