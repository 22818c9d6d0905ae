-- Counts of each kind of dirt in the report archive.
WITH r AS (
  SELECT *, regexp_replace(BaseDateTime, '^\s+|\s+$', '', 'g') AS s FROM position_reports
), f AS (
  SELECT *, CASE WHEN regexp_matches(s, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}$')
              THEN try_strptime(replace(s, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts FROM r
), c AS (
  SELECT count(*) AS "rows",
    count(*) FILTER (WHERE MMSI IS NULL AND BaseDateTime IS NULL AND LAT IS NULL AND LON IS NULL AND SOG IS NULL
      AND COG IS NULL AND Heading IS NULL AND VesselName IS NULL AND IMO IS NULL AND CallSign IS NULL
      AND VesselType IS NULL AND Status IS NULL AND Length IS NULL AND Width IS NULL AND Draft IS NULL
      AND Cargo IS NULL AND TransceiverClass IS NULL) AS all_null,
    count(*) FILTER (WHERE MMSI IS NULL) AS null_mmsi,
    count(*) FILTER (WHERE LAT IS NULL OR LON IS NULL) AS missing_position,
    count(*) FILTER (WHERE NOT (LAT BETWEEN -90 AND 90) OR NOT (LON BETWEEN -180 AND 180)) AS no_position,
    count(*) FILTER (WHERE ts IS NULL) AS bad_time,
    count(*) FILTER (WHERE Heading = 511) AS heading_unavailable,
    count(*) FILTER (WHERE SOG = 102.3) AS speed_unavailable,
    count(*) FILTER (WHERE COG = 360) AS course_unavailable,
    count(*) FILTER (WHERE IMO = 'IMO0000000') AS imo_placeholder,
    count(*) FILTER (WHERE Length = 0 OR Width = 0) AS zero_size,
    count(*) FILTER (WHERE regexp_matches(VesselName, '^\s|\s$|@$')) AS name_untidy
  FROM f
), d AS (
  SELECT count(*) AS n FROM (SELECT DISTINCT MMSI, BaseDateTime, LAT, LON, SOG, COG, Heading, VesselName, IMO,
    CallSign, VesselType, Status, Length, Width, Draft, Cargo, TransceiverClass FROM position_reports)
)
SELECT issue, count FROM (
  UNPIVOT (SELECT c.*, c."rows" - d.n AS repeated_row FROM c, d) ON COLUMNS(*) INTO NAME issue VALUE count
)
