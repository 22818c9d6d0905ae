-- Great-circle distance from each report to (-37.5, 179.6), NULL for NULL or NaN input.
SELECT MMSI, BaseDateTime,
       CASE WHEN LAT IS NULL OR LON IS NULL OR isnan(LAT) OR isnan(LON) THEN NULL ELSE
       round(2 * 6378137.0 * asin(sqrt(least(1.0,
           pow(sin((radians(-37.5) - radians(LAT)) / 2), 2)
           + cos(radians(LAT)) * cos(radians(-37.5)) * pow(sin((radians(179.6) - radians(LON)) / 2), 2)))), 1) END AS distance_m
FROM position_reports
