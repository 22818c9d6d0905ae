-- Runs of a voyage's reports more than 1,000 m from every piece of its planned route.
WITH r AS (
  SELECT MMSI, LAT, LON, regexp_replace(BaseDateTime, '^\s+|\s+$', '', 'g') AS s FROM voyage_reports
), t AS (
  SELECT MMSI, LAT, LON, try_strptime(replace(s, 'T', ' '), '%Y-%m-%d %H:%M:%S') AS ts
  FROM r WHERE regexp_matches(s, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}$')
    AND MMSI IS NOT NULL AND LAT BETWEEN -90 AND 90 AND LON BETWEEN -180 AND 180
), w AS (
  SELECT voyage_id, unnest(waypoints, recursive := true), generate_subscripts(waypoints, 1) AS k FROM voyage_plans
), seg AS (
  SELECT voyage_id, LAT AS lat1, LON AS lon1,
         coalesce(lead(LAT) OVER o, LAT) AS lat2, coalesce(lead(LON) OVER o, LON) AS lon2
  FROM w WHERE LAT BETWEEN -90 AND 90 AND LON BETWEEN -180 AND 180 WINDOW o AS (PARTITION BY voyage_id ORDER BY k)
), sailed AS (
  SELECT DISTINCT voyage_id, p.MMSI AS mmsi, ts, LAT, LON
  FROM t JOIN voyage_plans p ON t.MMSI = p.MMSI
  WHERE epoch_us(ts) BETWEEN epoch_us(depart_time) AND epoch_us(arrive_time)
), plane AS (
  SELECT sailed.*, 6378137.0 * cos(radians(LAT)) * radians((lon1 - LON + 540) % 360 - 180) AS x,
         6378137.0 * radians(lat1 - LAT) AS y,
         6378137.0 * cos(radians(LAT)) * radians((lon2 - lon1 + 540) % 360 - 180) AS dx,
         6378137.0 * radians(lat2 - lat1) AS dy
  FROM sailed JOIN seg USING (voyage_id)
), far AS (
  SELECT *, CASE WHEN dx * dx + dy * dy > 0 THEN greatest(0, least(1, -(x * dx + y * dy) / (dx * dx + dy * dy))) ELSE 0 END AS k
  FROM plane
), off AS (
  SELECT voyage_id, mmsi, ts, LAT, LON, min(sqrt(pow(x + k * dx, 2) + pow(y + k * dy, 2))) AS m FROM far GROUP BY ALL
), island AS (
  SELECT *, row_number() OVER (PARTITION BY voyage_id ORDER BY ts, LAT, LON)
          - row_number() OVER (PARTITION BY voyage_id, m > 1000 ORDER BY ts, LAT, LON) AS g
  FROM off
)
SELECT voyage_id, mmsi, min(ts) AS start_time, arg_min(LAT, (ts, LAT, LON)) AS LAT, arg_min(LON, (ts, LAT, LON)) AS LON,
       max(ts) AS end_time, count(*) AS reports, max(m) AS max_offset_m
FROM island WHERE m > 1000 GROUP BY voyage_id, mmsi, g
