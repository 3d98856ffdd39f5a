SELECT *, row_number() OVER (
    ORDER BY tx_amount DESC NULLS LAST, tx_date DESC NULLS LAST, source, id) AS ordinal
FROM statement
