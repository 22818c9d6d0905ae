-- Brute-force equirectangular self-join at 100 m; longitude difference wrapped to [-pi, pi].
WITH p AS (
  SELECT MMSI, LAT, LON FROM position_reports
  WHERE MMSI IS NOT NULL AND LAT BETWEEN -90 AND 90 AND LON BETWEEN -180 AND 180
), j AS (
  SELECT a.MMSI AS MMSI1, b.MMSI AS MMSI2,
         6378137.0 * sqrt(
           pow(((((radians(b.LON) - radians(a.LON)) + pi()) % (2 * pi()) + 2 * pi()) % (2 * pi()) - pi())
               * cos((radians(a.LAT) + radians(b.LAT)) / 2), 2)
           + pow(radians(b.LAT) - radians(a.LAT), 2)) AS d
  FROM p a JOIN p b ON abs(a.LAT - b.LAT) < 0.001 AND a.MMSI <> b.MMSI
)
SELECT MMSI1, MMSI2, round(d, 1) AS distance FROM j WHERE d < 100
