WITH spellings AS (
    SELECT field, spelling, lower(regexp_replace(spelling, '[^\pL\p{Nd}]', '', 'g')) AS folded,
           count(*) AS row_count
    FROM (SELECT unnest(['type', 'center']) AS field, unnest([imaging_assay_type, center]) AS spelling
          FROM imaging_level2)
    WHERE spelling IS NOT NULL GROUP BY field, spelling
)
SELECT field, spelling, row_count,
       first_value(spelling) OVER (PARTITION BY field, folded ORDER BY row_count DESC, spelling) AS usual,
       CASE field || ':' || folded
           WHEN 'type:he' THEN spelling <> 'H&E'
           WHEN 'type:merfish' THEN spelling <> 'MERFISH'
           WHEN 'center:pilotcenter' THEN spelling <> 'Pilot Center'
           ELSE false END AS escapes_rule
FROM spellings QUALIFY count(*) OVER (PARTITION BY field, folded) > 1
