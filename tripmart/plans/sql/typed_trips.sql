SELECT * EXCLUDE (origin, file_name, revision, source_year, source_month, source, trip_hash, valid, errors, erroneous)
FROM records
