-- Valid and rejected points per route file and the great-circle length along its waypoints.
WITH a AS (
  SELECT regexp_replace(file_name, '\.csv$', '') AS route, line_no, line,
         regexp_matches(line, '^[+-]?\d+(\.\d+)?,[+-]?\d+(\.\d+)?$') AS ok FROM waypoint_lines
), v AS (
  SELECT route, row_number() OVER (PARTITION BY route ORDER BY line_no) AS k,
         CAST(split_part(line, ',', 1) AS DOUBLE) AS LAT, CAST(split_part(line, ',', 2) AS DOUBLE) AS LON
  FROM a WHERE ok
), legs AS (
  SELECT a.route, 2 * 6378137.0 * asin(sqrt(least(1.0,
           pow(sin((radians(b.LAT) - radians(a.LAT)) / 2), 2)
           + cos(radians(a.LAT)) * cos(radians(b.LAT)) * pow(sin((radians(b.LON) - radians(a.LON)) / 2), 2)))) AS d
  FROM v a JOIN v b ON a.route = b.route AND b.k = a.k + 1
)
SELECT route, count(*) FILTER (WHERE ok) AS points, count(*) FILTER (WHERE NOT ok) AS rejected,
       coalesce(round((SELECT sum(d) FROM legs WHERE legs.route = a.route), 1), 0.0) AS length_m
FROM a GROUP BY route
