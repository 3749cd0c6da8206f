-- Every record of every message, trailing empty pieces dropped.
WITH m AS (
  SELECT msg_seq, any_value(raw) AS raw, any_value(received_at) AS received_at
  FROM edi_messages GROUP BY msg_seq
), t AS (
  SELECT msg_seq, raw, received_at, regexp_replace(raw, '[\r\n]', '', 'g') AS text FROM m
), typed AS (
  SELECT *, CASE WHEN length(text) >= 9 THEN substr(text, 4, 6) END AS msg_type FROM t
)
, r AS (SELECT msg_seq, regexp_replace(text, '''+$', '') AS s FROM typed WHERE text IS NOT NULL)
, u AS (
  SELECT msg_seq, unnest(string_split(s, '''')) AS record, unnest(range(len(string_split(s, '''')))) AS i
  FROM r WHERE s <> ''
)
SELECT msg_seq, i::INT AS rec_no, substr(record, 1, 2) AS tag, record FROM u
