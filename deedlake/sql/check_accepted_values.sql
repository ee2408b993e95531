-- Class texts of the clean sales outside the four known classes.
SELECT 'property_classification' AS column_name, property_classification AS value, count(*) AS failing_rows
FROM clean_sales
WHERE property_classification IS NOT NULL
  AND property_classification NOT IN ('سكني', 'تجاري', 'زراعي', 'صناعي')
GROUP BY property_classification
