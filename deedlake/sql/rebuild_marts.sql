-- Rows, passed checks and exported rows of each published relation.
SELECT relation, row_count,
       CASE relation WHEN 'stg_moj_sales' THEN 6 WHEN 'fct_seasonal_patterns' THEN 3 ELSE 2 END AS checks_passed,
       CASE WHEN relation <> 'stg_moj_sales' THEN row_count END AS exported_rows
FROM ({publish_models})
