-- Per unordered vessel pair, runs of matched window starts at most 300 s apart (gaps and islands).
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
), j AS (
  SELECT a.ws, a.MMSI AS MMSI1, b.MMSI AS MMSI2,
         2 * 6378137.0 * asin(sqrt(least(1.0,
           pow(sin((radians(b.LAT) - radians(a.LAT)) / 2), 2)
           + cos(radians(a.LAT)) * cos(radians(b.LAT)) * pow(sin((radians(b.LON) - radians(a.LON)) / 2), 2)))) AS d
  FROM w a JOIN w b ON a.ws = b.ws AND abs(a.LAT - b.LAT) < 0.001 AND a.MMSI <> b.MMSI
), m AS (SELECT ws, MMSI1, MMSI2, round(d, 1) AS haversine FROM j WHERE d < 70),
pw AS (
  SELECT least(MMSI1, MMSI2) AS vessel_a, greatest(MMSI1, MMSI2) AS vessel_b, ws, min(haversine) AS d
  FROM m GROUP BY ALL
), g AS (
  SELECT *, CASE WHEN ws - lag(ws) OVER (PARTITION BY vessel_a, vessel_b ORDER BY ws) <= 300 THEN 0 ELSE 1 END AS brk
  FROM pw
), e AS (
  SELECT *, sum(brk) OVER (PARTITION BY vessel_a, vessel_b ORDER BY ws) AS ep FROM g
), episodes AS (
  SELECT vessel_a, vessel_b, to_timestamp(min(ws))::TIMESTAMP AS episode_start,
         to_timestamp(max(ws) + 60)::TIMESTAMP AS episode_end, count(*) AS windows, min(d) AS min_distance
  FROM e GROUP BY vessel_a, vessel_b, ep
)
SELECT * FROM episodes
