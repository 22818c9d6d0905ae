-- Reports and distinct vessels per 0.01-degree cell over a day, counted from the reports themselves.
WITH r AS (
  SELECT MMSI, LAT, LON, regexp_replace(BaseDateTime, '^\s+|\s+$', '', 'g') AS s FROM position_reports
), t AS (
  SELECT MMSI, LAT, LON, try_strptime(replace(s, 'T', ' '), '%Y-%m-%d %H:%M:%S') AS ts
  FROM r WHERE regexp_matches(s, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}$')
    AND MMSI IS NOT NULL AND LAT BETWEEN -90 AND 90 AND LON BETWEEN -180 AND 180
)
SELECT CAST(floor(LAT * 100) AS INTEGER) AS cell_lat, CAST(floor(LON * 100) AS INTEGER) AS cell_lon,
       count(*) AS reports, count(DISTINCT MMSI) AS vessels
FROM t
WHERE ts >= TIMESTAMP '2026-05-04 06:00:00' AND ts < TIMESTAMP '2026-05-05 06:00:00'
GROUP BY ALL
