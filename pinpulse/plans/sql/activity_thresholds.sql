-- Exact cut points of district activity per feed.
WITH d_rejected AS (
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
), d_act AS (
    SELECT state, district, CAST(count(*) AS BIGINT) AS update_count,
           CAST(sum(demo_age_5_17 + demo_age_17_) AS BIGINT) AS total_corrections
    FROM d_clean GROUP BY state, district
), b_act AS (
    SELECT state, district, CAST(count(*) AS BIGINT) AS update_count,
           CAST(sum(coalesce(bio_age_5_17, 0) + coalesce(bio_age_17_, 0)) AS BIGINT) AS total_updates
    FROM b_clean WHERE state IS NOT NULL AND district IS NOT NULL GROUP BY state, district
)
SELECT 'demographic' AS feed, CAST(count(*) AS BIGINT) AS districts, CAST(min(update_count) AS BIGINT) AS min_count,
       quantile_cont(update_count, 0.15) AS p15, quantile_cont(update_count, 0.2) AS p20,
       quantile_cont(update_count, 0.5) AS p50, quantile_cont(update_count, 0.75) AS p75 FROM d_act
UNION ALL
SELECT 'biometric' AS feed, CAST(count(*) AS BIGINT) AS districts, CAST(min(update_count) AS BIGINT) AS min_count,
       quantile_cont(update_count, 0.15) AS p15, quantile_cont(update_count, 0.2) AS p20,
       quantile_cont(update_count, 0.5) AS p50, quantile_cont(update_count, 0.75) AS p75 FROM b_act
