-- Raw lines cleaning drops, with the reason.
SELECT * FROM (
SELECT 'enrolment' AS feed, l.file_name, l.date, l.state, l.district, l.pincode,
       CASE WHEN l.file_name IN (SELECT file_name FROM enrolment_rows WHERE overflow IS NOT NULL)
                 OR l.file_name NOT IN (SELECT file_name FROM chunk_files WHERE feed = 'enrolment') THEN 'rejected_file'
            WHEN NOT coalesce(regexp_full_match(l.date, '\d{1,2}-\d{1,2}-\d{4}'), false) OR try_strptime(l.date, '%d-%m-%Y') IS NULL THEN 'bad_date'
            WHEN l.state IS NULL OR l.district IS NULL OR l.pincode IS NULL THEN 'null_key' END AS reason
FROM enrolment_rows l WHERE ends_with(l.file_name, '.csv')
UNION ALL
SELECT 'demographic' AS feed, l.file_name, l.date, l.state, l.district, l.pincode,
       CASE WHEN l.file_name IN (SELECT file_name FROM demographic_rows WHERE overflow IS NOT NULL)
                 OR l.file_name NOT IN (SELECT file_name FROM chunk_files WHERE feed = 'demographic') THEN 'rejected_file'
            WHEN NOT coalesce(regexp_full_match(l.date, '\d{1,2}-\d{1,2}-\d{4}'), false) OR try_strptime(l.date, '%d-%m-%Y') IS NULL THEN 'bad_date'
            WHEN l.state IS NULL OR l.district IS NULL OR l.pincode IS NULL THEN 'null_key' END AS reason
FROM demographic_rows l WHERE ends_with(l.file_name, '.csv')
UNION ALL
SELECT 'biometric' AS feed, l.file_name, l.date, l.state, l.district, l.pincode,
       CASE WHEN l.file_name IN (SELECT file_name FROM biometric_rows WHERE overflow IS NOT NULL)
                 OR l.file_name NOT IN (SELECT file_name FROM chunk_files WHERE feed = 'biometric') THEN 'rejected_file'
            WHEN NOT coalesce(regexp_full_match(l.date, '\d{1,2}-\d{1,2}-\d{4}'), false) OR try_strptime(l.date, '%d-%m-%Y') IS NULL THEN 'bad_date'
             END AS reason
FROM biometric_rows l WHERE ends_with(l.file_name, '.csv')
) WHERE reason IS NOT NULL
