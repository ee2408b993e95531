-- Growth of each city from its first to its last year with sales, as a yearly rate, best first.
WITH city AS (
    SELECT city, region_en, region_ar, min(year) AS base_year, max(year) AS latest_year,
           CAST(max(year) - min(year) AS INTEGER) AS year_span,
           arg_min(annual_transactions, year) AS base_transactions, arg_max(annual_transactions, year) AS latest_transactions,
           arg_min(annual_value, year) AS base_value, arg_max(annual_value, year) AS latest_value,
           arg_max(median_price, year) AS latest_median_price, arg_max(median_price_per_m2, year) AS latest_median_price_per_m2
    FROM ({yearly_city_stats})
    GROUP BY ALL
    HAVING city IS NOT NULL AND year_span >= {min_span} AND base_transactions >= {min_base}
), rated AS (
    SELECT *, (latest_transactions / base_transactions) ** (1.0::DOUBLE / year_span) - 1 AS sales_rate,
           (latest_value / nullif(base_value, 0)) ** (1.0::DOUBLE / year_span) - 1 AS value_rate
    FROM city
)
SELECT * EXCLUDE (sales_rate, value_rate), round(sales_rate * 10000, 0) / 10000 + 0.0 AS transaction_cagr,
       round(value_rate * 10000, 0) / 10000 + 0.0 AS value_cagr,
       rank() OVER (ORDER BY sales_rate DESC, city, region_en, region_ar NULLS LAST) AS growth_rank
FROM rated
