-- Every archived report of each vessel named as MMSI1 in the alert table, as WKT points.
SELECT MMSI AS mmsi,
       CASE WHEN LAT IS NOT NULL AND LON IS NOT NULL THEN printf('POINT(%.8f %.8f)', LON, LAT) END AS loc
FROM position_reports WHERE MMSI IN (SELECT MMSI1 FROM alert_log WHERE MMSI1 IS NOT NULL)
