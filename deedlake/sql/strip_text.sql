-- Each distinct alternate-layout city and district text with its stripped form.
SELECT source_column, value, {strip:value} AS stripped
FROM (
    SELECT DISTINCT 'city_text' AS source_column, {token_null:city_text} AS value
    FROM deed_rows_alt WHERE source_file LIKE 'MOJ-Sales-%' AND source_file LIKE '%.csv'
    UNION
    SELECT DISTINCT 'district_text', {token_null:district_text}
    FROM deed_rows_alt WHERE source_file LIKE 'MOJ-Sales-%' AND source_file LIKE '%.csv'
) AS texts
