-- Present, non-null timestamp cells as epoch milliseconds.
WITH m AS (SELECT msg_offset, received_at, body, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM messages),
e AS (SELECT *, coalesce(json_type(j) = 'OBJECT'
    AND json_type(j, '$.pubsubname') = 'VARCHAR'
    AND json_type(j, '$.traceid') = 'VARCHAR'
    AND json_type(j, '$.id') = 'VARCHAR'
    AND json_type(j, '$.datacontenttype') = 'VARCHAR'
    AND json_type(j, '$.source') = 'VARCHAR'
    AND json_type(j, '$.specversion') = 'VARCHAR'
    AND json_type(j, '$.type') = 'VARCHAR'
    AND json_type(j, '$.topic') = 'VARCHAR'
    AND json_type(j, '$.data') = 'OBJECT'
    AND coalesce(list_bool_and(list_transform(json_keys(j, '$.data'),
          lambda k: json_type(json_extract(j, '$.data'), '$."' || k || '"') = 'VARCHAR')), true)
    AND list_contains(json_keys(j, '$.data'), 'request') AND list_contains(json_keys(j, '$.data'), 'data'), false) AS env,
  coalesce(json_type(j) = 'OBJECT' AND json_type(j, '$.request') = 'VARCHAR'
    AND (json_type(j, '$.data') IS NULL OR json_type(j, '$.data') IN ('NULL', 'VARCHAR')), false) AS flat
  FROM m),
u AS (SELECT msg_offset, received_at, body,
  CASE WHEN env THEN 'envelope' WHEN flat THEN 'flat' ELSE 'invalid' END AS form,
  CASE WHEN env THEN json_extract_string(j, '$.data.request') WHEN flat THEN json_extract_string(j, '$.request') END AS request,
  CASE WHEN env THEN json_extract_string(j, '$.data.data')
       WHEN flat AND json_type(j, '$.data') = 'VARCHAR' THEN json_extract_string(j, '$.data') END AS payload
  FROM e),
a AS (SELECT * FROM u WHERE form <> 'invalid' AND request = 'upsert' AND payload IS NOT NULL AND length(payload) >= 1),
d AS (SELECT a.*, CAST(payload AS JSON) AS p FROM a
      WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
        AND coalesce(list_bool_and(list_transform(json_keys(payload),
              lambda k: json_type(payload, '$."' || k || '"') = 'OBJECT')), true)),
dc AS (SELECT msg_offset, p, unnest(json_keys(p)) AS col FROM d),
c AS (SELECT msg_offset, col, label, json_extract(p, '$."' || col || '"."' || label || '"') AS cell
      FROM (SELECT msg_offset, p, col, unnest(json_keys(p, '$."' || col || '"')) AS label FROM dc))
SELECT msg_offset, label AS row_label, CAST(cell AS VARCHAR) AS raw, CASE WHEN json_type(cell) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN
         CAST(floor(CASE WHEN abs(CAST(cell AS DECIMAL(38,6))) < 100000000000 THEN CAST(cell AS DECIMAL(38,6)) * 1000
                         WHEN abs(CAST(cell AS DECIMAL(38,6))) < 100000000000000 THEN CAST(cell AS DECIMAL(38,6))
                         WHEN abs(CAST(cell AS DECIMAL(38,6))) < 100000000000000000 THEN CAST(cell AS DECIMAL(38,6)) / 1000
                         ELSE CAST(cell AS DECIMAL(38,6)) / 1000000 END) AS BIGINT)
       WHEN json_type(cell) = 'VARCHAR' AND regexp_matches(json_extract_string(cell, '$'), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}')
         THEN epoch_ms(TRY_CAST(json_extract_string(cell, '$') AS TIMESTAMPTZ)) END AS ms
FROM c WHERE col = 'timestamp' AND json_type(cell) <> 'NULL'
