-- Each message's branch: its rule type, too_short, or unrouted.
WITH m AS (
  SELECT msg_seq, any_value(raw) AS raw, any_value(received_at) AS received_at
  FROM edi_messages GROUP BY msg_seq
), t AS (
  SELECT msg_seq, raw, received_at, regexp_replace(raw, '[\r\n]', '', 'g') AS text FROM m
), typed AS (
  SELECT *, CASE WHEN length(text) >= 9 THEN substr(text, 4, 6) END AS msg_type FROM t
)
, rule_types AS (SELECT json_extract_string(body, '$.msg_type') AS t FROM rule_files)
SELECT msg_seq, msg_type,
  CASE WHEN raw IS NULL OR length(text) < 9 THEN 'too_short'
       WHEN msg_type IN (SELECT t FROM rule_types) THEN msg_type
       ELSE 'unrouted' END AS branch
FROM typed
