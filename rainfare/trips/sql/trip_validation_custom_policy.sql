-- uses: judged_trips
SELECT upload_id, average_speed_mph, rejection_reasons
FROM judged_trips
WHERE source_table = 'trip_uploads' AND policy = 'february'
