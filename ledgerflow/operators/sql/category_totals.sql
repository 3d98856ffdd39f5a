SELECT *, row_number() OVER (ORDER BY tx_amount DESC NULLS LAST, category, subcategory) AS ordinal
FROM totals
