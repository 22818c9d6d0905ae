-- Neighbouring positions of a vessel that are 600 s or more apart, or too far apart for the time.
WITH r AS (
  SELECT MMSI, LAT, LON, regexp_replace(BaseDateTime, '^\s+|\s+$', '', 'g') AS s FROM position_reports
), t AS (
  SELECT DISTINCT MMSI, LAT, LON, try_strptime(replace(s, 'T', ' '), '%Y-%m-%d %H:%M:%S') AS ts
  FROM r WHERE regexp_matches(s, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}$')
    AND MMSI IS NOT NULL AND LAT BETWEEN -90 AND 90 AND LON BETWEEN -180 AND 180
), step AS (
  SELECT MMSI AS mmsi, ts AS time1, LAT AS LAT1, LON AS LON1,
         lead(ts) OVER w AS time2, lead(LAT) OVER w AS LAT2, lead(LON) OVER w AS LON2
  FROM t WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY MMSI ORDER BY ts, LAT, LON)
), d AS (
  SELECT *, CAST(epoch(time2) - epoch(time1) AS BIGINT) AS gap_s,
         2 * 6378137.0 * asin(sqrt(least(1.0,
           pow(sin((radians(LAT2) - radians(LAT1)) / 2), 2)
           + cos(radians(LAT1)) * cos(radians(LAT2)) * pow(sin((radians(LON2) - radians(LON1)) / 2), 2)))) AS m
  FROM step WHERE time2 IS NOT NULL
), f AS (
  SELECT *, gap_s >= 600 AS silent, m > 1000 AND m > 50 * gap_s AS jump FROM d
)
SELECT mmsi, time1, LAT1, LON1, time2, LAT2, LON2, gap_s, round(m, 1) AS distance_m, silent, jump
FROM f WHERE silent OR jump
