-- Per vessel: report count, first and last valid report time, latest non-NULL static fields.
WITH r AS (
  SELECT *, CASE WHEN regexp_matches(regexp_replace(BaseDateTime, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}$')
                 THEN try_strptime(replace(regexp_replace(BaseDateTime, '^\s+|\s+$', '', 'g'), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS t
  FROM position_reports
), v AS (SELECT * FROM r WHERE MMSI IS NOT NULL AND t IS NOT NULL)
SELECT MMSI AS mmsi, count(*) AS reports, min(t) AS first_seen, max(t) AS last_seen,
  (max({'t': t, 'v': VesselName}) FILTER (WHERE VesselName IS NOT NULL)).v AS VesselName,
  (max({'t': t, 'v': IMO}) FILTER (WHERE IMO IS NOT NULL)).v AS IMO,
  (max({'t': t, 'v': CallSign}) FILTER (WHERE CallSign IS NOT NULL)).v AS CallSign,
  (max({'t': t, 'v': VesselType}) FILTER (WHERE VesselType IS NOT NULL)).v AS VesselType,
  (max({'t': t, 'v': Length}) FILTER (WHERE Length IS NOT NULL)).v AS Length,
  (max({'t': t, 'v': Width}) FILTER (WHERE Width IS NOT NULL)).v AS Width,
  (max({'t': t, 'v': TransceiverClass}) FILTER (WHERE TransceiverClass IS NOT NULL)).v AS TransceiverClass
FROM v GROUP BY MMSI
