-- Each distinct class text of the clean sales with its labels.
SELECT DISTINCT property_classification, {class_label:property_classification} AS classification_en,
       property_classification AS classification_ar
FROM clean_sales
