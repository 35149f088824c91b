-- The terms in which the other statements are written.
WITH
candidates AS (
    SELECT e.entity_id AS id,
           i.cloud_storage_path AS image,
           i.imaging_assay_type = 'H&E' AS he,
           NOT coalesce(i.filename LIKE '%.ome.tif' OR i.filename LIKE '%.ome.tiff', false) AS "convert",
           i.imaging_assay_type AS "type",
           i.center,
           nullif(regexp_extract(i.cloud_storage_path, '(s3|gs)://', 1), '') AS cloud_provider,
           i.filename, i.file_size, i.updated_at, e.data_release, e.released_at
    FROM entities e JOIN imaging_level2 i USING (entity_id)
    WHERE e.component = 'ImagingLevel2'
      AND i.imaging_assay_type <> 'MERFISH' AND i.center <> 'Pilot Center'
),
checked_documents AS (
    SELECT *, CASE
        WHEN body IS NULL THEN 'not_found'
        WHEN NOT json_valid(body) THEN 'bad_json'
        WHEN json_type(body) <> 'ARRAY' THEN 'not_array'
        WHEN NOT list_has_all(['OBJECT'], json_type(body, '$[*]')) THEN 'bad_element'
        ELSE 'accepted' END AS status
    FROM manifest_files
),
raw_records AS (
    SELECT * FROM asset_records
    UNION ALL BY NAME
    SELECT file_id, published_at, unnest(items)::VARCHAR AS record,
           generate_subscripts(items, 1) AS record_pos
    FROM (SELECT *, CASE WHEN status = 'accepted' THEN json_extract(body, '$[*]') END AS items
          FROM checked_documents)
),
all_records AS (
    SELECT *,
           CASE WHEN json_type(doc, '$.synid') = 'VARCHAR' THEN doc ->> '$.synid' END AS synid,
           CASE WHEN json_type(doc, '$.thumbnail') = 'VARCHAR' THEN doc ->> '$.thumbnail' END AS thumbnail,
           CASE WHEN json_type(doc, '$.minerva') = 'VARCHAR' THEN doc ->> '$.minerva' END AS minerva,
           json_exists(doc, '$.thumbnail') AS has_thumbnail,
           json_exists(doc, '$.minerva') AS has_minerva
    FROM (SELECT *, CASE WHEN NOT json_valid(record) THEN '{}'
                         WHEN json_type(record) = 'OBJECT' THEN record ELSE '{}' END AS doc
          FROM raw_records)
),
stored_records AS (SELECT * FROM all_records WHERE file_id IS NULL),
fetched_records AS (SELECT * FROM all_records WHERE file_id IS NOT NULL),
identified AS (SELECT * FROM stored_records WHERE synid <> ''),
claims AS (
    SELECT synid, record_pos, 'thumbnail' AS asset, thumbnail AS uri FROM identified WHERE thumbnail <> ''
    UNION ALL
    SELECT synid, record_pos, 'minerva', minerva FROM identified WHERE minerva <> ''
),
lookup_entries AS (
    SELECT synid, record_pos, file_id, published_at,
           if(has_thumbnail, thumbnail, '') AS thumbnail, if(has_minerva, minerva, '') AS minerva
    FROM all_records WHERE synid <> ''
),
stored_lookup AS (
    SELECT * FROM lookup_entries WHERE file_id IS NULL
    QUALIFY row_number() OVER (PARTITION BY synid ORDER BY record_pos DESC) = 1
),
completions AS (
    SELECT synid AS id,
           greatest(min(coalesce(rendered_at, '-infinity')) FILTER (has_thumbnail),
                    min(coalesce(rendered_at, '-infinity')) FILTER (has_minerva)) AS complete_at
    FROM identified GROUP BY synid HAVING bool_or(has_thumbnail) AND bool_or(has_minerva)
),
flagged AS (
    SELECT *,
           id NOT IN (SELECT synid FROM identified WHERE has_thumbnail) AS miniature,
           id NOT IN (SELECT synid FROM identified WHERE has_minerva) AS minerva
    FROM candidates
),
backlog AS (SELECT * FROM flagged WHERE miniature OR minerva),
-- A token is a CSV field with the comma or line feed after it.
tokenized AS (
    SELECT submission_id, text,
           regexp_extract_all(text, '(?:"(?:[^"]|"")*")?(?:[^",\n][^,\n]*)?[,\n]') AS tokens
    FROM (SELECT submission_id, regexp_replace(content, '^\x{FEFF}', '') || chr(13) || chr(10) AS text
          FROM sheet_submissions)
),
placed_tokens AS (
    SELECT *, regexp_replace(token, '(,|\r?\n)$', '') AS field,
           count(*) FILTER (suffix(token, chr(10))) OVER (
               PARTITION BY submission_id ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS line
    FROM (SELECT submission_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS n
          FROM tokenized WHERE array_to_string(tokens, '') = text)
),
sheet_lines AS (
    SELECT submission_id,
           list(if(prefix(field, '"'),
                   replace(regexp_extract(field, '^"((?:[^"]|"")*)"', 1), '""', '"')
                       || regexp_replace(field, '^"(?:[^"]|"")*"', ''),
                   field) ORDER BY n) AS fields,
           row_number() OVER (PARTITION BY submission_id ORDER BY line) - 1 AS row_no
    FROM placed_tokens GROUP BY submission_id, line HAVING count(*) > 1 OR max(field) <> ''
),
checked_sheets AS (
    SELECT *,
           concat_ws(',', if(list_contains(header, 'id'), NULL, 'id'),
                     if(list_contains(header, 'image'), NULL, 'image')) AS absent,
           CASE WHEN content IS NULL THEN 'not_found'
                WHEN header IS NULL OR widest > len(header) THEN 'unparsable'
                WHEN absent <> '' THEN 'missing_columns'
                WHEN data_rows = 0 THEN 'empty' ELSE 'valid' END AS status
    FROM sheet_submissions LEFT JOIN (
        SELECT submission_id, arg_min(fields, row_no) AS header,
               max(len(fields)) AS widest, max(row_no) AS data_rows
        FROM sheet_lines GROUP BY submission_id) USING (submission_id)
),
sheet_rows AS (
    SELECT submission_id, run_id, submitted_at, row_no,
           nullif(fields[list_position(header, 'id')], '') AS id,
           nullif(fields[list_position(header, 'image')], '') AS image,
           nullif(fields[list_position(header, 'type')], '') AS "type",
           nullif(fields[list_position(header, 'center')], '') AS center
    FROM checked_sheets JOIN sheet_lines USING (submission_id)
    WHERE status = 'valid' AND row_no > 0
),
attempts AS (
    SELECT DISTINCT submission_id, run_id, submitted_at, id FROM sheet_rows WHERE id IS NOT NULL
),
registrations AS (
    SELECT DISTINCT entity_id AS id, cloud_storage_path AS path FROM imaging_level2
    WHERE entity_id IS NOT NULL AND contains(cloud_storage_path, '://')
),
alias_links AS (
    SELECT DISTINCT a.id, b.id AS other
    FROM registrations a JOIN registrations b USING (path) WHERE a.id <> b.id
)
