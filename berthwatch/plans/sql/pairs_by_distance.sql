-- Brute-force distance self-join: ordered pairs of usable reports of different vessels < 100 m.
-- The |dLAT| test is implied by the distance (d >= R |dphi|) and only speeds the join up.
WITH p AS (
  SELECT MMSI, LAT, LON FROM position_reports
  WHERE MMSI IS NOT NULL AND LAT BETWEEN -90 AND 90 AND LON BETWEEN -180 AND 180
), j AS (
  SELECT a.MMSI AS MMSI1, b.MMSI AS MMSI2,
         2 * 6378137.0 * asin(sqrt(least(1.0,
           pow(sin((radians(b.LAT) - radians(a.LAT)) / 2), 2)
           + cos(radians(a.LAT)) * cos(radians(b.LAT)) * pow(sin((radians(b.LON) - radians(a.LON)) / 2), 2)))) AS d
  FROM p a JOIN p b ON abs(a.LAT - b.LAT) < 0.001 AND a.MMSI <> b.MMSI
)
SELECT MMSI1, MMSI2, round(d, 1) AS haversine FROM j WHERE d < 100
