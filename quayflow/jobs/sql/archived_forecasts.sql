-- Forecast messages archived: the 10 record has 18 fields and its field 3 (the
-- name) is neither empty nor over 35 UTF-8 bytes; content is the text.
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
SELECT msg_seq, b[4] AS vslname, text AS content FROM rows
WHERE msg_type = 'FTVD7D' AND len(b) = 18 AND b[4] <> '' AND strlen(b[4]) <= 35
