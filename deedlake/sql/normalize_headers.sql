-- Every catalogued header cell, raw and cleaned (trimmed, then byte-order marks removed).
SELECT file_name, CAST(position AS INTEGER) AS position, header,
       regexp_replace({strip:header}, chr(65279), '', 'g') AS header_clean
FROM (SELECT file_name, generate_subscripts(header, 1) AS position, unnest(header) AS header
      FROM source_files) AS cells
