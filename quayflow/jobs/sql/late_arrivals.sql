-- Header time (field 5 of a leading 00 record) and broker lag of each message.
WITH m AS (
  SELECT msg_seq, any_value(raw) AS raw, any_value(received_at) AS received_at
  FROM edi_messages GROUP BY msg_seq
), t AS (
  SELECT msg_seq, raw, received_at, regexp_replace(raw, '[\r\n]', '', 'g') AS text FROM m
), typed AS (
  SELECT *, CASE WHEN length(text) >= 9 THEN substr(text, 4, 6) END AS msg_type FROM t
)
, h AS (
  SELECT msg_seq, msg_type, received_at,
         substr(split_part(text, '''', 1), 1, 2) AS tag,
         split_part(split_part(text, '''', 1), ':', 7) AS f5
  FROM typed WHERE text IS NOT NULL
), hh AS (
  SELECT *, CASE WHEN tag = '00' AND regexp_full_match(f5, '[0-9]{12}') THEN try_strptime(f5, '%Y%m%d%H%M') END AS ht
  FROM h
)
SELECT msg_seq, msg_type, floor((epoch_us(received_at) - epoch_us(ht)) / 60000000)::BIGINT AS lag_minutes
FROM hh WHERE ht IS NOT NULL AND epoch_us(received_at) - epoch_us(ht) > 3600000000
