-- Every delivered chunk file with its line count and status.
WITH lines AS (
    SELECT file_name, count(*) AS n, bool_or(overflow IS NOT NULL) AS over FROM enrolment_rows GROUP BY file_name
    UNION ALL SELECT file_name, count(*), bool_or(overflow IS NOT NULL) FROM demographic_rows GROUP BY file_name
    UNION ALL SELECT file_name, count(*), bool_or(overflow IS NOT NULL) FROM biometric_rows GROUP BY file_name
), per_file AS (
    SELECT file_name, sum(n) AS n, bool_or(over) AS over FROM lines GROUP BY file_name
)
SELECT f.feed, f.file_name, CAST(coalesce(p.n, 0) AS BIGINT) AS lines,
       CASE WHEN NOT ends_with(f.file_name, '.csv') THEN 'skipped'
            WHEN coalesce(p.n, 0) = 0 THEN 'empty'
            WHEN coalesce(p.over, false) THEN 'rejected' ELSE 'loaded' END AS status
FROM chunk_files f LEFT JOIN per_file p USING (file_name)
