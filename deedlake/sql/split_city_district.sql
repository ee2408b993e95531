-- City and district of every sales-file row.
SELECT source_file, transaction_ref, city, district FROM ({cleaned_sales_rows}) AS cleaned_rows
