-- Valid waypoints of planned routes with the plan's vessel id.
WITH v AS (
  SELECT regexp_replace(file_name, '\.csv$', '') AS route, line_no, line FROM waypoint_lines
  WHERE regexp_matches(line, '^[+-]?\d+(\.\d+)?,[+-]?\d+(\.\d+)?$')
), s AS (
  SELECT route, row_number() OVER (PARTITION BY route ORDER BY line_no) - 1 AS seq,
         CAST(split_part(line, ',', 1) AS DOUBLE) AS LAT, CAST(split_part(line, ',', 2) AS DOUBLE) AS LON
  FROM v
)
SELECT s.route, s.seq, p.mmsi AS MMSI, s.LAT, s.LON FROM s JOIN route_plans p USING (route)
