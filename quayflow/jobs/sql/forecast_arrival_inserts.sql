-- Accepted forecast-arrival inserts (FTVD7D key 91): the cells the insert sets,
-- empty text as NULL, flag and canceled read as integers, limits checked.
-- Positions from the forecast rule file: vessel_id q8, name_cn q9, name q10,
-- voyage q11, date_a q18, port q20, function q2, movement q13.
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
  SELECT msg_seq, q FROM rows
  WHERE msg_type = 'FTVD7D' AND len(q) = 25 AND regexp_full_match(q[3] || q[14], '[+-]?[0-9]+')
    AND TRY_CAST(q[3] || q[14] AS INTEGER) = 91
), v AS (
  SELECT msg_seq, nullif(q[9], '') AS vslid, nullif(q[10], '') AS vslnamecn, nullif(q[11], '') AS vslname,
         nullif(q[12], '') AS impvoy, nullif(q[19], '') AS berpln, nullif(q[21], '') AS port,
         CASE WHEN regexp_full_match(q[14], '[+-]?[0-9]+') THEN TRY_CAST(q[14] AS INTEGER) END AS flag,
         CASE WHEN regexp_full_match(q[3], '[+-]?[0-9]+') THEN TRY_CAST(q[3] AS INTEGER) END AS canceled
  FROM k
)
SELECT * FROM v
WHERE vslid IS NOT NULL AND strlen(vslid) <= 20 AND vslname IS NOT NULL AND strlen(vslname) <= 35
  AND coalesce(strlen(vslnamecn), 0) <= 35 AND coalesce(strlen(impvoy), 0) <= 10
  AND coalesce(strlen(berpln), 0) <= 20 AND coalesce(strlen(port), 0) <= 10
  AND flag IS NOT NULL AND canceled IS NOT NULL
