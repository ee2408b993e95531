-- Each distinct deal-date text of the sales files with its parsed date.
SELECT deal_date, {parse_date:deal_date} AS date_gregorian
FROM (SELECT DISTINCT date_gregorian AS deal_date FROM ({scanned_sales_rows}) AS s) AS texts
