-- Track of the default vessel id 987654321.
SELECT LAT, LON, VesselName FROM position_reports WHERE MMSI = 987654321
