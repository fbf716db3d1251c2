-- Cleaned enrolment table.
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
)
SELECT * FROM e_clean
