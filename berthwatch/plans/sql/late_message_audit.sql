-- Messages whose broker time is more than 10 minutes after the end of their later window.
WITH m AS (
  SELECT partition_id, msg_offset, broker_ts, decode(msg_value) AS v FROM report_messages
), j AS (
  SELECT partition_id, msg_offset, broker_ts,
         CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS o FROM m
), d AS (
  SELECT partition_id, msg_offset, broker_ts,
         CASE WHEN json_type(o, '$.MMSI') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(o, '$.MMSI') AS INTEGER) END AS MMSI,
         CASE WHEN json_type(o, '$.BaseDateTime') = 'VARCHAR'
              THEN regexp_replace(json_extract_string(o, '$.BaseDateTime'), '^\s+|\s+$', '', 'g') END AS s
  FROM j
), t AS (
  SELECT partition_id, msg_offset, MMSI, broker_ts,
         CASE WHEN regexp_matches(s, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}$')
              THEN try_strptime(replace(s, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS event_time
  FROM d
)
SELECT partition_id, msg_offset, MMSI, event_time, broker_ts,
       CAST(floor((epoch_us(broker_ts) - epoch_us(event_time)) / 1000000) AS BIGINT) AS lag_s
FROM t
WHERE event_time IS NOT NULL
  AND epoch_us(broker_ts) - (CAST(floor(epoch(event_time) / 30) * 30 AS BIGINT) + 60) * 1000000 > 600 * 1000000
