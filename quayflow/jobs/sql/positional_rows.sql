-- Positional row (fields of the 00 and 10 records) of each port-call message.
WITH m AS (
  SELECT msg_seq, any_value(raw) AS raw, any_value(received_at) AS received_at
  FROM edi_messages GROUP BY msg_seq
), t AS (
  SELECT msg_seq, raw, received_at, regexp_replace(raw, '[\r\n]', '', 'g') AS text FROM m
), typed AS (
  SELECT *, CASE WHEN length(text) >= 9 THEN substr(text, 4, 6) END AS msg_type FROM t
)
, r AS (
  SELECT msg_seq, msg_type, regexp_replace(text, '''+$', '') AS s FROM typed
  WHERE msg_type IN ('FTVD7D', 'VDL24H')
), k AS (
  SELECT msg_seq, msg_type,
         list_filter(CASE WHEN s = '' THEN []::VARCHAR[] ELSE string_split(s, '''') END,
                     lambda x: substr(x, 1, 2) IN ('00', '10')) AS kept
  FROM r
), f AS (
  SELECT msg_seq, msg_type,
         flatten(list_transform(kept, lambda x: string_split(regexp_replace(x, ':+$', ''), ':')[2:])) AS fields
  FROM k
)
SELECT msg_seq, fields, len(fields)::INT AS n_fields FROM f
