-- Every report with its UTC report date (NULL when the time is missing or invalid).
WITH r AS (SELECT *, regexp_replace(BaseDateTime, '^\s+|\s+$', '', 'g') AS s FROM position_reports)
SELECT CAST(CASE WHEN regexp_matches(s, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}$')
            THEN try_strptime(replace(s, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS DATE) AS report_date,
       * EXCLUDE (s)
FROM r
