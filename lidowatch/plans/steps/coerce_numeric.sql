-- uses: typed_readings
SELECT reading_id, value_text, value FROM typed_readings
