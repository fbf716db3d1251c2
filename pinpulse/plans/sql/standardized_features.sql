-- Extended model inputs scaled to mean 0 and population sd 1.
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
), e_base AS (
    SELECT *,
        avg(total_enrolment) OVER (PARTITION BY pincode ORDER BY date, state, district ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_avg_7d,
        avg(total_enrolment) OVER (PARTITION BY pincode ORDER BY date, state, district ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS rolling_avg_30d,
        coalesce(total_enrolment - lag(total_enrolment) OVER (PARTITION BY pincode ORDER BY date, state, district), 0) AS velocity
    FROM e_clean
), e_feat AS (
    SELECT date, pincode, state, district, total_enrolment, age_0_5, age_5_17, age_18_greater, rolling_avg_7d, rolling_avg_30d,
        CASE WHEN rolling_avg_7d + 1 <> 0 THEN total_enrolment / (rolling_avg_7d + 1) ELSE 0 END AS spike_ratio,
        CASE WHEN total_enrolment + 1 <> 0 THEN age_18_greater / (total_enrolment + 1) ELSE 0 END AS adult_ratio,
        CASE WHEN total_enrolment + 1 <> 0 THEN age_5_17 / (total_enrolment + 1) ELSE 0 END AS child_spike,
        CAST(isodow(date) - 1 AS INT) AS day_of_week,
        CAST(CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS INT) AS is_weekend,
        total_enrolment - rolling_avg_7d AS deviation_7d,
        total_enrolment - rolling_avg_30d AS deviation_30d,
        CASE WHEN total_enrolment + 1 <> 0 THEN age_0_5 / (total_enrolment + 1) ELSE 0 END AS infant_ratio,
        CAST(velocity AS BIGINT) AS velocity
    FROM e_base
), stats AS (SELECT avg(total_enrolment) AS m_total_enrolment, stddev_pop(total_enrolment) AS s_total_enrolment, avg(rolling_avg_7d) AS m_rolling_avg_7d, stddev_pop(rolling_avg_7d) AS s_rolling_avg_7d, avg(rolling_avg_30d) AS m_rolling_avg_30d, stddev_pop(rolling_avg_30d) AS s_rolling_avg_30d, avg(spike_ratio) AS m_spike_ratio, stddev_pop(spike_ratio) AS s_spike_ratio, avg(adult_ratio) AS m_adult_ratio, stddev_pop(adult_ratio) AS s_adult_ratio, avg(child_spike) AS m_child_spike, stddev_pop(child_spike) AS s_child_spike, avg(deviation_7d) AS m_deviation_7d, stddev_pop(deviation_7d) AS s_deviation_7d, avg(is_weekend) AS m_is_weekend, stddev_pop(is_weekend) AS s_is_weekend, avg(infant_ratio) AS m_infant_ratio, stddev_pop(infant_ratio) AS s_infant_ratio, avg(velocity) AS m_velocity, stddev_pop(velocity) AS s_velocity FROM e_feat)
SELECT date, pincode, state, district,
       CASE WHEN s_total_enrolment > 0 THEN (total_enrolment - m_total_enrolment) / s_total_enrolment ELSE 0 END AS total_enrolment,
       CASE WHEN s_rolling_avg_7d > 0 THEN (rolling_avg_7d - m_rolling_avg_7d) / s_rolling_avg_7d ELSE 0 END AS rolling_avg_7d,
       CASE WHEN s_rolling_avg_30d > 0 THEN (rolling_avg_30d - m_rolling_avg_30d) / s_rolling_avg_30d ELSE 0 END AS rolling_avg_30d,
       CASE WHEN s_spike_ratio > 0 THEN (spike_ratio - m_spike_ratio) / s_spike_ratio ELSE 0 END AS spike_ratio,
       CASE WHEN s_adult_ratio > 0 THEN (adult_ratio - m_adult_ratio) / s_adult_ratio ELSE 0 END AS adult_ratio,
       CASE WHEN s_child_spike > 0 THEN (child_spike - m_child_spike) / s_child_spike ELSE 0 END AS child_spike,
       CASE WHEN s_deviation_7d > 0 THEN (deviation_7d - m_deviation_7d) / s_deviation_7d ELSE 0 END AS deviation_7d,
       CASE WHEN s_is_weekend > 0 THEN (is_weekend - m_is_weekend) / s_is_weekend ELSE 0 END AS is_weekend,
       CASE WHEN s_infant_ratio > 0 THEN (infant_ratio - m_infant_ratio) / s_infant_ratio ELSE 0 END AS infant_ratio,
       CASE WHEN s_velocity > 0 THEN (velocity - m_velocity) / s_velocity ELSE 0 END AS velocity
FROM e_feat, stats
