-- Per non-NULL MMSI1: rows, distinct non-NULL partners, closest distance.
SELECT MMSI1 AS mmsi, count(*) AS alert_rows, count(DISTINCT MMSI2) AS partners, min(haversine) AS min_distance
FROM alert_log WHERE MMSI1 IS NOT NULL GROUP BY MMSI1
