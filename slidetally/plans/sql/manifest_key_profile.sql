SELECT key_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(kind) END AS json_type,
       count(*) AS records, count(*) / (SELECT count(*) FROM asset_records) AS share,
       min(record_pos) AS first_pos, max(record_pos) AS last_pos
FROM (SELECT record_pos, unnest(json_keys(doc)) AS key_name, unnest(json_type(doc, '$.*')) AS kind
      FROM stored_records)
GROUP BY 1, 2
