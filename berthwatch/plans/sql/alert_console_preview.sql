-- First 20 alerts by MMSI1, MMSI2, haversine ascending, NULLs last.
SELECT MMSI1, MMSI2, haversine FROM alert_log
ORDER BY MMSI1 ASC NULLS LAST, MMSI2 ASC NULLS LAST, haversine ASC NULLS LAST LIMIT 20
