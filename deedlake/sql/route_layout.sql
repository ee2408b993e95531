-- Layout of every catalogued file.
SELECT file_name,
       CASE WHEN NOT (file_name LIKE 'MOJ-Sales-%' AND file_name LIKE '%.csv') THEN 'skipped'
            WHEN file_name LIKE '%2023-Q1%' THEN 'alternate' ELSE 'standard' END AS layout
FROM source_files
