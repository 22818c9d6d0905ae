-- Valid waypoints of planned routes, timed evenly over the planned period (UTC, whole seconds).
WITH v AS (
  SELECT regexp_replace(file_name, '\.csv$', '') AS route, line_no, line FROM waypoint_lines
  WHERE regexp_matches(line, '^[+-]?\d+(\.\d+)?,[+-]?\d+(\.\d+)?$')
), s AS (
  SELECT route, row_number() OVER (PARTITION BY route ORDER BY line_no) - 1 AS seq,
         count(*) OVER (PARTITION BY route) AS n,
         CAST(split_part(line, ',', 1) AS DOUBLE) AS LAT, CAST(split_part(line, ',', 2) AS DOUBLE) AS LON
  FROM v
)
SELECT s.route, s.seq, CAST(p.mmsi AS VARCHAR) AS msg_key, p.mmsi AS MMSI,
       strftime(make_timestamp(epoch_us(p.start_time) + (CAST(s.seq AS BIGINT) * p.duration_s * 1000000) // s.n),
                '%Y-%m-%dT%H:%M:%S') AS BaseDateTime,
       s.LAT, s.LON
FROM s JOIN route_plans p USING (route)
