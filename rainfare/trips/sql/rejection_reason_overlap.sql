-- uses: validated_trips
WITH lists AS (
    SELECT string_split(rejection_reasons, ',') AS reasons FROM validated_trips WHERE rejection_reasons <> ''
),
firsts AS (SELECT reasons, unnest(reasons) AS reason_a FROM lists),
pairs AS (SELECT *, unnest(reasons) AS reason_b FROM firsts)
SELECT reason_a, reason_b, count(*) AS trip_count,
    count(*) FILTER (list_has_all([reason_a, reason_b], reasons)) AS exclusive_count
FROM pairs
WHERE reason_a <= reason_b
GROUP BY ALL
