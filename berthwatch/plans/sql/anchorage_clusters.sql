-- Places of dense stops, every stop compared with every other one nearby.
WITH RECURSIVE s AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY MMSI, LAT, LON) AS i, * FROM (
    SELECT DISTINCT MMSI, LAT, LON FROM position_reports
    WHERE MMSI IS NOT NULL AND LAT BETWEEN -90 AND 90 AND LON BETWEEN -180 AND 180 AND SOG BETWEEN 0 AND 0.5)
), near AS MATERIALIZED (
  SELECT a.i, b.i AS j, b.MMSI AS other FROM s a JOIN s b ON b.LAT BETWEEN a.LAT - 0.003 AND a.LAT + 0.003
  WHERE 2 * 6378137.0 * asin(sqrt(least(1.0, pow(sin((radians(b.LAT) - radians(a.LAT)) / 2), 2)
    + cos(radians(a.LAT)) * cos(radians(b.LAT)) * pow(sin((radians(b.LON) - radians(a.LON)) / 2), 2)))) <= 300
), dense AS MATERIALIZED (
  SELECT i FROM near GROUP BY i HAVING count(DISTINCT other) >= 3
), link AS MATERIALIZED (
  SELECT i, j FROM near WHERE i IN (FROM dense) AND j IN (FROM dense)
), reach(i, place) AS (
  SELECT i, i FROM dense
  UNION
  SELECT l.j, r.place FROM reach r JOIN link l ON l.i = r.i WHERE l.j > r.place
), label AS (
  SELECT i, min(place) AS place FROM reach GROUP BY i
), sums AS (
  SELECT place, count(DISTINCT MMSI) AS vessels, count(*) AS stops, min(LAT) AS south, max(LAT) AS north,
         sum(cos(radians(LAT)) * cos(radians(LON))) AS x, sum(cos(radians(LAT)) * sin(radians(LON))) AS y, sum(sin(radians(LAT))) AS z
  FROM label JOIN s USING (i) GROUP BY place
)
SELECT vessels, stops, south, north, degrees(atan2(z, sqrt(x * x + y * y))) AS lat, degrees(atan2(y, x)) AS lon FROM sums
