-- Row width per type taken from its first message, and how many messages agree.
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
), w AS (
  SELECT msg_seq, msg_type,
         len(flatten(list_transform(kept, lambda x: string_split(regexp_replace(x, ':+$', ''), ':')[2:]))) AS n
  FROM k
), f AS (
  SELECT msg_type, min(msg_seq) AS first_msg_seq, arg_min(n, msg_seq) AS width FROM w GROUP BY msg_type
)
SELECT f.msg_type, f.first_msg_seq, f.width::INT AS width,
       count(*) FILTER (WHERE w.n = f.width) AS same_width,
       count(*) FILTER (WHERE w.n <> f.width) AS other_width
FROM w JOIN f USING (msg_type) GROUP BY f.msg_type, f.first_msg_seq, f.width
