WITH released AS (
    SELECT entity_id AS id, count(*) AS n, list(component) AS components FROM entities GROUP BY ALL
),
described AS (
    SELECT entity_id AS id, count(*) AS n, count(imaging_assay_type) AS typed,
           list(imaging_assay_type) AS types, list(center) AS centers
    FROM imaging_level2 GROUP BY ALL
)
SELECT id,
       CASE WHEN d.n IS NULL THEN 'no_metadata'
            WHEN r.n IS NULL THEN 'not_released'
            WHEN NOT list_contains(components, 'ImagingLevel2') THEN 'other_component'
            WHEN list_contains(types, 'MERFISH') THEN 'excluded_type'
            WHEN list_contains(centers, 'Pilot Center') THEN 'excluded_center'
            WHEN typed < d.n THEN 'null_type' ELSE 'null_center' END AS reason,
       coalesce(r.n, 0) AS entity_rows, coalesce(d.n, 0) AS metadata_rows
FROM released r FULL JOIN described d USING (id)
WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM candidates)
  AND (d.n IS NOT NULL OR list_contains(components, 'ImagingLevel2'))
