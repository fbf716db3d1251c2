-- Files and rows read and kept per feed.
WITH e_rejected AS (
    SELECT DISTINCT file_name FROM enrolment_rows WHERE overflow IS NOT NULL
), e_loadable AS (
    SELECT file_name FROM chunk_files
    WHERE feed = 'enrolment' AND ends_with(file_name, '.csv')
      AND file_name NOT IN (SELECT file_name FROM e_rejected)
), e_lines AS (
    SELECT * FROM enrolment_rows WHERE file_name IN (SELECT file_name FROM e_loadable)
), e_typed AS (
    SELECT file_name, date AS date_text, CASE WHEN regexp_full_match(date, '\d{1,2}-\d{1,2}-\d{4}') THEN CAST(try_strptime(date, '%d-%m-%Y') AS DATE) END AS date, state, district, pincode,
           CASE WHEN regexp_full_match(trim(age_0_5), '-?\d+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(age_0_5), '^-?\d+') AS BIGINT) END AS age_0_5, CASE WHEN regexp_full_match(trim(age_5_17), '-?\d+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(age_5_17), '^-?\d+') AS BIGINT) END AS age_5_17, CASE WHEN regexp_full_match(trim(age_18_greater), '-?\d+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(age_18_greater), '^-?\d+') AS BIGINT) END AS age_18_greater
    FROM e_lines
), e_clean AS (
    SELECT date, pincode, state, district, CAST(sum(coalesce(age_0_5, 0)) + sum(coalesce(age_5_17, 0)) + sum(coalesce(age_18_greater, 0)) AS BIGINT) AS total_enrolment, CAST(sum(coalesce(age_0_5, 0)) AS BIGINT) AS age_0_5, CAST(sum(coalesce(age_5_17, 0)) AS BIGINT) AS age_5_17, CAST(sum(coalesce(age_18_greater, 0)) AS BIGINT) AS age_18_greater
    FROM e_typed
    WHERE date IS NOT NULL AND state IS NOT NULL AND district IS NOT NULL AND pincode IS NOT NULL
    GROUP BY date, pincode, state, district
), d_rejected AS (
    SELECT DISTINCT file_name FROM demographic_rows WHERE overflow IS NOT NULL
), d_loadable AS (
    SELECT file_name FROM chunk_files
    WHERE feed = 'demographic' AND ends_with(file_name, '.csv')
      AND file_name NOT IN (SELECT file_name FROM d_rejected)
), d_lines AS (
    SELECT * FROM demographic_rows WHERE file_name IN (SELECT file_name FROM d_loadable)
), d_typed AS (
    SELECT file_name, date AS date_text, CASE WHEN regexp_full_match(date, '\d{1,2}-\d{1,2}-\d{4}') THEN CAST(try_strptime(date, '%d-%m-%Y') AS DATE) END AS date, state, district, pincode,
           CASE WHEN regexp_full_match(trim(demo_age_5_17), '-?\d+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(demo_age_5_17), '^-?\d+') AS BIGINT) END AS demo_age_5_17, CASE WHEN regexp_full_match(trim(demo_age_17_), '-?\d+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(demo_age_17_), '^-?\d+') AS BIGINT) END AS demo_age_17_
    FROM d_lines
), d_clean AS (
    SELECT date, pincode, state, district, CAST(sum(coalesce(demo_age_5_17, 0)) AS BIGINT) AS demo_age_5_17, CAST(sum(coalesce(demo_age_17_, 0)) AS BIGINT) AS demo_age_17_
    FROM d_typed
    WHERE date IS NOT NULL AND state IS NOT NULL AND district IS NOT NULL AND pincode IS NOT NULL
    GROUP BY date, pincode, state, district
), b_rejected AS (
    SELECT DISTINCT file_name FROM biometric_rows WHERE overflow IS NOT NULL
), b_loadable AS (
    SELECT file_name FROM chunk_files
    WHERE feed = 'biometric' AND ends_with(file_name, '.csv')
      AND file_name NOT IN (SELECT file_name FROM b_rejected)
), b_lines AS (
    SELECT * FROM biometric_rows WHERE file_name IN (SELECT file_name FROM b_loadable)
), b_typed AS (
    SELECT file_name, date AS date_text, CASE WHEN regexp_full_match(date, '\d{1,2}-\d{1,2}-\d{4}') THEN CAST(try_strptime(date, '%d-%m-%Y') AS DATE) END AS date, state, district, pincode,
           CASE WHEN regexp_full_match(trim(bio_age_5_17), '-?\d+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(bio_age_5_17), '^-?\d+') AS BIGINT) END AS bio_age_5_17, CASE WHEN regexp_full_match(trim(bio_age_17_), '-?\d+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(bio_age_17_), '^-?\d+') AS BIGINT) END AS bio_age_17_
    FROM b_lines
), b_clean AS (
    SELECT date, state, district, pincode, bio_age_5_17, bio_age_17_ FROM b_typed WHERE date IS NOT NULL
)
SELECT 'enrolment' AS feed, (SELECT CAST(count(*) AS BIGINT) FROM chunk_files WHERE feed = 'enrolment' AND ends_with(file_name, '.csv')) AS files_found, (SELECT CAST(count(DISTINCT file_name) AS BIGINT) FROM e_lines) AS files_loaded, (SELECT CAST(count(*) AS BIGINT) FROM e_lines) AS raw_rows, (SELECT CAST(count(*) AS BIGINT) FROM e_clean) AS cleaned_rows
UNION ALL
SELECT 'demographic' AS feed, (SELECT CAST(count(*) AS BIGINT) FROM chunk_files WHERE feed = 'demographic' AND ends_with(file_name, '.csv')) AS files_found, (SELECT CAST(count(DISTINCT file_name) AS BIGINT) FROM d_lines) AS files_loaded, (SELECT CAST(count(*) AS BIGINT) FROM d_lines) AS raw_rows, (SELECT CAST(count(*) AS BIGINT) FROM d_clean) AS cleaned_rows
UNION ALL
SELECT 'biometric' AS feed, (SELECT CAST(count(*) AS BIGINT) FROM chunk_files WHERE feed = 'biometric' AND ends_with(file_name, '.csv')) AS files_found, (SELECT CAST(count(DISTINCT file_name) AS BIGINT) FROM b_lines) AS files_loaded, (SELECT CAST(count(*) AS BIGINT) FROM b_lines) AS raw_rows, (SELECT CAST(count(*) AS BIGINT) FROM b_clean) AS cleaned_rows
