SELECT row_ord, if(n = 1, 3, greatest(1, ceil(4 * (revenue_rank - 1) / (n - 1))))::INT AS revenue_quartile
FROM (SELECT *, count(*) OVER () AS n FROM ({{global_rank}}))
