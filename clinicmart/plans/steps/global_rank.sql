SELECT row_ord, row_number() OVER (ORDER BY amount, row_ord) AS revenue_rank FROM ({{log_with_amounts}})
