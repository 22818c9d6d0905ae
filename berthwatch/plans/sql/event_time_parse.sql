-- Report time text to UTC timestamp; NULL unless a real time written yyyy-MM-dd[T ]HH:mm:ss.
WITH r AS (SELECT BaseDateTime, regexp_replace(BaseDateTime, '^\s+|\s+$', '', 'g') AS s FROM position_reports)
SELECT BaseDateTime,
       CASE WHEN regexp_matches(s, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}$')
            THEN try_strptime(replace(s, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS event_time
FROM r
