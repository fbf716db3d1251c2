-- Cleaned demographic table.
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
)
SELECT * FROM d_clean
