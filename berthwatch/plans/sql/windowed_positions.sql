-- Distinct (window, MMSI, LAT, LON, time) with report counts; 60 s windows every 30 s.
WITH r AS (
  SELECT MMSI, LAT, LON, regexp_replace(BaseDateTime, '^\s+|\s+$', '', 'g') AS s FROM position_reports
), t AS (
  SELECT MMSI, LAT, LON, try_strptime(replace(s, 'T', ' '), '%Y-%m-%d %H:%M:%S') AS ts
  FROM r WHERE regexp_matches(s, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}$')
), w AS (
  SELECT MMSI, LAT, LON, ts, unnest([0, 30]) AS back,
         CAST(floor(epoch(ts) / 30) * 30 AS BIGINT) AS last_start
  FROM t WHERE ts IS NOT NULL
)
SELECT to_timestamp(last_start - back)::TIMESTAMP AS window_start,
       to_timestamp(last_start - back + 60)::TIMESTAMP AS window_end,
       MMSI, LAT, LON, ts AS BaseDateTime, count(*) AS count
FROM w GROUP BY ALL
