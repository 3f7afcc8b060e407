-- uses: valid_fleet_trips, trip_tracks
SELECT trip_id, vehicle_id, trip_distance, coalesce(fix_count, 0) AS fix_count, track_miles,
    trip_distance / nullif(track_miles, 0) AS meter_ratio
FROM valid_fleet_trips LEFT JOIN trip_tracks USING (trip_id)
