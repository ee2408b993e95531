-- Per sales file in the catalog: its layout and the column names its cleaned header cells map to.
WITH files AS (
    SELECT file_name, header,
           CASE WHEN file_name LIKE '%2023-Q1%' THEN 'alternate' ELSE 'standard' END AS layout
    FROM source_files
    WHERE file_name LIKE 'MOJ-Sales-%' AND file_name LIKE '%.csv'
),
cells AS (
    SELECT file_name, layout,
           regexp_replace({strip:h}, chr(65279), '', 'g') AS header_clean
    FROM (SELECT file_name, layout, unnest(header) AS h FROM files) AS u
),
header_map(layout, header_clean, column_name) AS (VALUES {header_map})
SELECT f.file_name, f.layout,
       coalesce((SELECT list(m.column_name)
                 FROM cells c JOIN header_map m
                   ON m.layout = c.layout AND m.header_clean = c.header_clean
                 WHERE c.file_name = f.file_name), []) AS cols
FROM files f
