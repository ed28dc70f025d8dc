SELECT * EXCLUDE (corrupt_record, file_date) FROM ${first_deliveries}
