-- All pairs of vessels of a minute that will pass within 200 m in the next 600 s.
WITH r AS (
  SELECT MMSI, LAT, LON, SOG, COG, regexp_replace(BaseDateTime, '^\s+|\s+$', '', 'g') AS s FROM position_reports
  UNION ALL
  SELECT MMSI, LAT, LON, SOG, COG, regexp_replace(BaseDateTime, '^\s+|\s+$', '', 'g') AS s FROM voyage_reports
), t AS (
  SELECT DISTINCT MMSI, LAT, LON, SOG, COG, CAST(epoch(try_strptime(replace(s, 'T', ' '), '%Y-%m-%d %H:%M:%S')) AS BIGINT) AS t
  FROM r WHERE regexp_matches(s, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}$')
    AND MMSI IS NOT NULL AND LAT BETWEEN -90 AND 90 AND LON BETWEEN -180 AND 180
    AND SOG >= 0 AND SOG < 102.3 AND COG >= 0 AND COG < 360
), seen AS (
  SELECT *, unnest(range(CAST(ceil(t / 60) AS BIGINT), CAST(ceil((t + 180) / 60) AS BIGINT))) AS m FROM t WHERE t IS NOT NULL
), latest AS (
  SELECT * FROM seen QUALIFY t = max(t) OVER (PARTITION BY m, MMSI)
), known AS (
  SELECT *, m * 60 - t AS age, SOG * 1852 / 3600 * cos(radians(COG)) AS vn, SOG * 1852 / 3600 * sin(radians(COG)) AS ve
  FROM latest QUALIFY count(*) OVER (PARTITION BY m, MMSI) = 1
), pair AS (
  SELECT a.m, a.MMSI AS vessel_a, b.MMSI AS vessel_b,
         6378137.0 * radians((b.LON - a.LON + 540) % 360 - 180) * cos(radians((a.LAT + b.LAT) / 2)) + b.ve * b.age - a.ve * a.age AS x,
         6378137.0 * radians(b.LAT - a.LAT) + b.vn * b.age - a.vn * a.age AS y,
         b.ve - a.ve AS dx, b.vn - a.vn AS dy
  FROM known a JOIN known b ON a.m = b.m AND a.MMSI < b.MMSI AND abs(a.LAT - b.LAT) < 1
), soon AS (
  SELECT *, CASE WHEN dx * dx + dy * dy > 0 THEN greatest(0, least(600, -(x * dx + y * dy) / (dx * dx + dy * dy))) ELSE 0 END AS s FROM pair
), near AS (
  SELECT *, sqrt(pow(x + s * dx, 2) + pow(y + s * dy, 2)) AS d FROM soon
)
SELECT make_timestamp(m * 60000000) AS minute, vessel_a, vessel_b, round(s, 1) AS closest_in_s, round(d, 1) AS distance_m
FROM near WHERE sqrt(x * x + y * y) >= 200 AND d < 200
