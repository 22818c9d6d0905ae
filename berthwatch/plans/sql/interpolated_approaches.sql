-- Vessels under 70 m apart at a full minute, each placed evenly between two of its reports.
WITH r AS (
  SELECT MMSI, LAT, LON, regexp_replace(BaseDateTime, '^\s+|\s+$', '', 'g') AS s FROM position_reports
), t AS (
  SELECT DISTINCT MMSI, LAT, LON, epoch(try_strptime(replace(s, 'T', ' '), '%Y-%m-%d %H:%M:%S'))::BIGINT AS ts
  FROM r WHERE regexp_matches(s, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}$')
    AND MMSI IS NOT NULL AND LAT BETWEEN -90 AND 90 AND LON BETWEEN -180 AND 180
), sure AS (
  SELECT * FROM t WHERE ts IS NOT NULL QUALIFY count(*) OVER (PARTITION BY MMSI, ts) = 1
), step AS (
  SELECT *, lead(ts) OVER w AS ts2, lead(LAT) OVER w AS LAT2, lead(LON) OVER w AS LON2
  FROM sure WINDOW w AS (PARTITION BY MMSI ORDER BY ts)
), usable AS (
  SELECT *, CASE WHEN LON2 - LON > 180 THEN LON2 - LON - 360 WHEN LON2 - LON < -180 THEN LON2 - LON + 360
                 ELSE LON2 - LON END AS east
  FROM step WHERE ts2 - ts <= 600 AND 2 * 6378137.0 * asin(sqrt(least(1.0,
           pow(sin((radians(LAT2) - radians(LAT)) / 2), 2)
           + cos(radians(LAT)) * cos(radians(LAT2)) * pow(sin((radians(LON2) - radians(LON)) / 2), 2)))) <= 50 * (ts2 - ts)
), mins AS (
  SELECT *, unnest(generate_series((ts + 59) // 60, ts2 // 60)) AS m FROM usable
), place AS (
  SELECT MMSI, m, min(CASE WHEN m * 60 = ts2 THEN LAT2 ELSE LAT + (LAT2 - LAT) * ((m * 60 - ts) / (ts2 - ts)) END) AS LAT,
         min(CASE WHEN m * 60 = ts2 THEN LON2 ELSE LON + east * ((m * 60 - ts) / (ts2 - ts)) END) AS LON
  FROM mins GROUP BY MMSI, m
), j AS (
  SELECT a.m, a.MMSI AS vessel_a, b.MMSI AS vessel_b,
         2 * 6378137.0 * asin(sqrt(least(1.0,
           pow(sin((radians(b.LAT) - radians(a.LAT)) / 2), 2)
           + cos(radians(a.LAT)) * cos(radians(b.LAT)) * pow(sin((radians(b.LON) - radians(a.LON)) / 2), 2)))) AS d
  FROM place a JOIN place b ON a.m = b.m AND abs(a.LAT - b.LAT) < 0.001 AND a.MMSI < b.MMSI
)
SELECT to_timestamp(m * 60)::TIMESTAMP AS minute, vessel_a, vessel_b, round(d, 1) AS distance_m FROM j WHERE d < 70
