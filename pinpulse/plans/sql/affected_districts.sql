-- Distinct districts flagged by any rule-based detector.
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
), d_days AS (
    SELECT date, state, district, CAST(count(*) AS BIGINT) AS total_updates FROM d_clean GROUP BY date, state, district
), d_base AS (
    SELECT *, avg(total_updates) OVER (PARTITION BY district ORDER BY date, state ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_avg
    FROM d_days
), d_spike AS (
    SELECT date, state, district, total_updates, rolling_avg,
           CASE WHEN rolling_avg + 1 <> 0 THEN total_updates / (rolling_avg + 1) END AS update_spike
    FROM d_base
), d_act AS (
    SELECT state, district, CAST(count(*) AS BIGINT) AS update_count,
           CAST(sum(demo_age_5_17 + demo_age_17_) AS BIGINT) AS total_corrections
    FROM d_clean GROUP BY state, district
), d_dark AS (
    SELECT state, district, update_count, 'Digital Dark Zone' AS zone_type FROM d_act
    WHERE update_count <= (SELECT quantile_cont(update_count, 0.2) FROM d_act)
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
), flags AS (
    SELECT state, district, true AS s, false AS z, false AS g FROM d_spike WHERE update_spike > CAST(3 AS DOUBLE)
    UNION ALL SELECT state, district, false, true, false FROM d_dark
    UNION ALL SELECT state, district, false, false, true FROM b_gaps
), affected AS (
    SELECT state, district, bool_or(s) AS in_syndicates, bool_or(z) AS in_dark_zones, bool_or(g) AS in_biometric_gaps,
           CAST(bool_or(s) AS INT) + CAST(bool_or(z) AS INT) + CAST(bool_or(g) AS INT) AS detectors
    FROM flags GROUP BY state, district
)
SELECT * FROM affected
