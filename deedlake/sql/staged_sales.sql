-- Clean sales with a known year and a positive price and area, labelled and priced per square metre.
SELECT sale.*, {class_label:sale.property_classification} AS classification_en,
       sale.property_classification AS classification_ar, sale.price / sale.area AS price_per_m2
FROM clean_sales AS sale
WHERE sale.year IS NOT NULL AND sale.price > 0 AND sale.area > 0
