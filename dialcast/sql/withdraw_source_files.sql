-- withdraw_source_files: the calls of all other files.
WITH raw_calls AS (
    SELECT * FROM main.raw_calls WHERE NOT contains(source_file, '/hr=14/')
)
-- calls of these records
SELECT * FROM calls
