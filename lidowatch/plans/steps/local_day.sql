-- uses: typed_readings
SELECT reading_id, ts_local, day, instant FROM typed_readings
