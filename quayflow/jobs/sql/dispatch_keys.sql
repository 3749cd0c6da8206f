-- Dispatch key of each port-call message whose first pass has its width.
-- Positions are those of the first passes in the rule files: function is q2,
-- movement q13 (forecasts, width 25) or q15 (confirmations, width 27).
WITH m AS (
  SELECT msg_seq, any_value(raw) AS raw FROM edi_messages GROUP BY msg_seq
), t AS (
  SELECT msg_seq, raw, regexp_replace(raw, '[\r\n]', '', 'g') AS text FROM m
), typed AS (
  SELECT *, CASE WHEN length(text) >= 9 THEN substr(text, 4, 6) END AS msg_type FROM t
), recs AS (
  SELECT msg_seq, msg_type, raw, text,
         CASE WHEN regexp_replace(text, '''+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(text, '''+$', ''), '''') END AS records
  FROM typed WHERE msg_type IN ('FTVD7D', 'VDL24H')
), rows AS (
  SELECT msg_seq, msg_type, raw, text,
         flatten(list_transform(list_filter(records, lambda x: substr(x, 1, 2) IN ('00', '10')),
                 lambda x: string_split(regexp_replace(x, ':+$', ''), ':')[2:])) AS q,
         flatten(list_transform(list_filter(records, lambda x: substr(x, 1, 2) = '10'),
                 lambda x: string_split(regexp_replace(x, ':+$', ''), ':')[2:])) AS b
  FROM recs
)
, k AS (
  SELECT msg_seq, msg_type,
         CASE msg_type WHEN 'FTVD7D' THEN q[3] || q[14] ELSE q[3] || q[16] END AS key_text
  FROM rows
  WHERE (msg_type = 'FTVD7D' AND len(q) = 25) OR (msg_type = 'VDL24H' AND len(q) = 27)
)
SELECT msg_seq, msg_type, key_text,
       CASE WHEN regexp_full_match(key_text, '[+-]?[0-9]+') THEN TRY_CAST(key_text AS INTEGER) END AS dispatch_key
FROM k
