-- Header drift per chunk file: normalised header, missing, extra and reordered columns.
WITH named AS (
    SELECT file_name, feed, header,
           coalesce(list_transform(string_split(header, ','), lambda x: lower(trim(x))), []::VARCHAR[]) AS names,
           CASE feed
               WHEN 'enrolment' THEN ['date', 'state', 'district', 'pincode', 'age_0_5', 'age_5_17', 'age_18_greater']
               WHEN 'demographic' THEN ['date', 'state', 'district', 'pincode', 'demo_age_5_17', 'demo_age_17_']
               WHEN 'biometric' THEN ['date', 'state', 'district', 'pincode', 'bio_age_5_17', 'bio_age_17_']
               ELSE []::VARCHAR[]
           END AS expected
    FROM chunk_files
)
SELECT file_name, feed,
       CASE WHEN header IS NOT NULL THEN array_to_string(names, ',') END AS normalized_header,
       list_filter(expected, lambda e: NOT list_contains(names, e)) AS missing_columns,
       list_filter(names, lambda x: NOT list_contains(expected, x)) AS extra_columns,
       list_filter(names, lambda x: list_contains(expected, x)) <> list_filter(expected, lambda e: list_contains(names, e)) AS reordered
FROM named
