-- uses: latest_trip_records
SELECT * FROM latest_trip_records WHERE rejection_reasons = ''
