-- Every report of each vessel named first in a 70 m sliding-window alert, as WKT points.
WITH r AS (
  SELECT MMSI, LAT, LON, regexp_replace(BaseDateTime, '^\s+|\s+$', '', 'g') AS s FROM position_reports
), t AS (
  SELECT MMSI, LAT, LON, try_strptime(replace(s, 'T', ' '), '%Y-%m-%d %H:%M:%S') AS ts
  FROM r WHERE regexp_matches(s, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}$')
    AND MMSI IS NOT NULL AND LAT BETWEEN -90 AND 90 AND LON BETWEEN -180 AND 180
), w AS (
  SELECT DISTINCT MMSI, LAT, LON, ts,
         CAST(floor(epoch(ts) / 30) * 30 AS BIGINT) - unnest([0, 30]) AS ws
  FROM t WHERE ts IS NOT NULL
), flagged AS (
  SELECT DISTINCT a.MMSI
  FROM w a JOIN w b ON a.ws = b.ws AND abs(a.LAT - b.LAT) < 0.001 AND a.MMSI <> b.MMSI
  WHERE 2 * 6378137.0 * asin(sqrt(least(1.0,
           pow(sin((radians(b.LAT) - radians(a.LAT)) / 2), 2)
           + cos(radians(a.LAT)) * cos(radians(b.LAT)) * pow(sin((radians(b.LON) - radians(a.LON)) / 2), 2)))) < 70
)
SELECT p.MMSI AS mmsi,
       CASE WHEN p.LAT IS NOT NULL AND p.LON IS NOT NULL
            THEN printf('POINT(%.8f %.8f)', p.LON, p.LAT) END AS loc
FROM position_reports p WHERE p.MMSI IN (SELECT MMSI FROM flagged)
