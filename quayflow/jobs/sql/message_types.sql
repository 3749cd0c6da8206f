-- Each distinct message with its type code.
WITH m AS (
  SELECT msg_seq, any_value(raw) AS raw, any_value(received_at) AS received_at
  FROM edi_messages GROUP BY msg_seq
), t AS (
  SELECT msg_seq, raw, received_at, regexp_replace(raw, '[\r\n]', '', 'g') AS text FROM m
), typed AS (
  SELECT *, CASE WHEN length(text) >= 9 THEN substr(text, 4, 6) END AS msg_type FROM t
)
SELECT msg_seq, msg_type FROM typed
