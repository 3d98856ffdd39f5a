SELECT id, category, subcategory,
       row_number() OVER (ORDER BY category ASC NULLS LAST, subcategory ASC NULLS LAST, id) AS ordinal
FROM tx_categories
