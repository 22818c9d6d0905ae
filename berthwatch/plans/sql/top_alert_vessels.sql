-- Ten vessels with most distinct partners, ties by smaller id.
WITH c AS (
  SELECT MMSI1 AS mmsi, count(DISTINCT MMSI2) AS partners FROM alert_log WHERE MMSI1 IS NOT NULL GROUP BY MMSI1
)
SELECT CAST(row_number() OVER (ORDER BY partners DESC, mmsi) AS INTEGER) AS rank, mmsi, partners
FROM c ORDER BY partners DESC, mmsi LIMIT 10
