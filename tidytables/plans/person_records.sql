-- The person records exactly as landed.
SELECT * FROM person_records
