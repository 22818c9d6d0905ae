-- Runs of a vessel's neighbouring positions inside an area, every position tested against every area.
WITH r AS (
  SELECT MMSI, LAT, LON, regexp_replace(BaseDateTime, '^\s+|\s+$', '', 'g') AS s FROM position_reports
), t AS (
  SELECT DISTINCT MMSI, LAT, LON, try_strptime(replace(s, 'T', ' '), '%Y-%m-%d %H:%M:%S') AS ts
  FROM r WHERE regexp_matches(s, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}$')
    AND MMSI IS NOT NULL AND LAT BETWEEN -90 AND 90 AND LON BETWEEN -180 AND 180
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY MMSI ORDER BY ts, LAT, LON) AS seq FROM t WHERE ts IS NOT NULL
), corner AS (
  SELECT area_id, name, len(outline) AS n, unnest(outline, recursive := true), generate_subscripts(outline, 1) AS k
  FROM sea_areas WHERE len(outline) >= 3
), edge AS (
  SELECT a.area_id, a.name, a.LAT AS lat1, a.LON AS lon1, b.LAT AS lat2, b.LON AS lon2
  FROM corner a JOIN corner b ON a.area_id = b.area_id AND b.k = a.k % a.n + 1
), box AS (
  SELECT area_id, min(lat1) AS south, max(lat1) AS north FROM edge GROUP BY area_id
), side AS (
  SELECT n.*, e.area_id, e.name, lat1, lat2,
         CASE WHEN lon1 - LON > 180 THEN lon1 - LON - 360 WHEN lon1 - LON < -180 THEN lon1 - LON + 360 ELSE lon1 - LON END AS x1,
         CASE WHEN lon2 - LON > 180 THEN lon2 - LON - 360 WHEN lon2 - LON < -180 THEN lon2 - LON + 360 ELSE lon2 - LON END AS x2
  FROM numbered n JOIN box ON n.LAT BETWEEN south AND north JOIN edge e USING (area_id)
), cut AS (
  SELECT *, CASE WHEN x1 <> x2 THEN lat1 + (lat2 - lat1) * (-x1 / (x2 - x1)) END AS y FROM side WHERE abs(x2 - x1) < 180
), judged AS (
  SELECT area_id, name, MMSI, ts, LAT, LON, seq,
         count(*) FILTER ((x1 > 0) <> (x2 > 0) AND y > LAT) % 2 = 1
         OR coalesce(bool_or(x1 * x2 <= 0 AND y = LAT), false)
         OR bool_or(x1 = 0 AND x2 = 0 AND LAT BETWEEN least(lat1, lat2) AND greatest(lat1, lat2)) AS inside
  FROM cut GROUP BY ALL
), island AS (
  SELECT *, seq - row_number() OVER (PARTITION BY area_id, MMSI ORDER BY seq) AS g FROM judged WHERE inside
)
SELECT area_id, name, MMSI AS mmsi, min(ts) AS enter_time, arg_min(LAT, seq) AS LAT, arg_min(LON, seq) AS LON,
       max(ts) AS exit_time, count(*) AS reports
FROM island GROUP BY area_id, name, MMSI, g
