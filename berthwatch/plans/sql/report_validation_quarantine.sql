-- Reports failing a detection rule, with the first failing rule as reason.
WITH r AS (
  SELECT *, regexp_replace(BaseDateTime, '^\s+|\s+$', '', 'g') AS s FROM position_reports
), f AS (
  SELECT *, CASE WHEN regexp_matches(s, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}$')
              THEN try_strptime(replace(s, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts FROM r
), q AS (
  SELECT * EXCLUDE (s, ts), CASE
    WHEN MMSI IS NULL THEN 'null_mmsi'
    WHEN LAT IS NULL OR LON IS NULL THEN 'missing_position'
    WHEN NOT (LAT BETWEEN -90 AND 90) OR NOT (LON BETWEEN -180 AND 180) THEN 'no_position'
    WHEN ts IS NULL THEN 'bad_time' END AS reason
  FROM f
)
SELECT * FROM q WHERE reason IS NOT NULL
