-- Valid waypoint lines per route file, numbered from 0 in line order.
WITH v AS (
  SELECT regexp_replace(file_name, '\.csv$', '') AS route, line_no, line FROM waypoint_lines
  WHERE regexp_matches(line, '^[+-]?\d+(\.\d+)?,[+-]?\d+(\.\d+)?$')
)
SELECT route, row_number() OVER (PARTITION BY route ORDER BY line_no) - 1 AS seq, line_no,
       CAST(split_part(line, ',', 1) AS DOUBLE) AS LAT, CAST(split_part(line, ',', 2) AS DOUBLE) AS LON
FROM v
