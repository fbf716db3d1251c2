-- Bottom 15% of districts by biometric rows, graded.
WITH b_rejected AS (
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
), b_act AS (
    SELECT state, district, CAST(count(*) AS BIGINT) AS update_count,
           CAST(sum(coalesce(bio_age_5_17, 0) + coalesce(bio_age_17_, 0)) AS BIGINT) AS total_updates
    FROM b_clean WHERE state IS NOT NULL AND district IS NOT NULL GROUP BY state, district
), b_cut AS (
    SELECT quantile_cont(update_count, 0.15) AS t, min(update_count) AS lo FROM b_act
), b_gaps AS (
    SELECT state, district, update_count,
           CASE WHEN CAST(update_count AS DOUBLE) <= 1.5 * lo THEN 'CRITICAL'
                WHEN CAST(update_count AS DOUBLE) <= 0.7 * t THEN 'HIGH' ELSE 'MEDIUM' END AS severity
    FROM b_act, b_cut WHERE update_count <= t
)
SELECT * FROM b_gaps
