-- All pairs of silences of 600 s or more that overlap by as much, near each other before and after.
WITH r AS (
  SELECT MMSI, LAT, LON, regexp_replace(BaseDateTime, '^\s+|\s+$', '', 'g') AS s FROM voyage_reports
), t AS (
  SELECT DISTINCT MMSI, LAT, LON, try_strptime(replace(s, 'T', ' '), '%Y-%m-%d %H:%M:%S') AS ts
  FROM r WHERE regexp_matches(s, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}$')
    AND MMSI IS NOT NULL AND LAT BETWEEN -90 AND 90 AND LON BETWEEN -180 AND 180
), step AS (
  SELECT MMSI, ts AS time1, LAT AS LAT1, LON AS LON1,
         lead(ts) OVER w AS time2, lead(LAT) OVER w AS LAT2, lead(LON) OVER w AS LON2
  FROM t WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY MMSI ORDER BY ts, LAT, LON)
), silent AS (
  SELECT * FROM step WHERE epoch(time2) - epoch(time1) >= 600
), pair AS (
  SELECT a.MMSI AS vessel_a, b.MMSI AS vessel_b,
         greatest(a.time1, b.time1) AS silent_from, least(a.time2, b.time2) AS silent_to,
         2 * 6378137.0 * asin(sqrt(least(1.0, pow(sin((radians(b.LAT1) - radians(a.LAT1)) / 2), 2)
           + cos(radians(a.LAT1)) * cos(radians(b.LAT1)) * pow(sin((radians(b.LON1) - radians(a.LON1)) / 2), 2)))) AS m1,
         2 * 6378137.0 * asin(sqrt(least(1.0, pow(sin((radians(b.LAT2) - radians(a.LAT2)) / 2), 2)
           + cos(radians(a.LAT2)) * cos(radians(b.LAT2)) * pow(sin((radians(b.LON2) - radians(a.LON2)) / 2), 2)))) AS m2
  FROM silent a JOIN silent b ON a.MMSI < b.MMSI AND a.time1 < b.time2 AND b.time1 < a.time2
)
SELECT vessel_a, vessel_b, silent_from, silent_to, round(m1, 1) AS before_m, round(m2, 1) AS after_m
FROM pair WHERE m1 < 5000 AND m2 < 5000 AND epoch(silent_to) - epoch(silent_from) >= 600
