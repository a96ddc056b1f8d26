SELECT row_ord,
       if(no_show = 'Yes', 0, revenue_usd) AS revenue_usd,
       if(no_show = 'Yes', NULL, satisfaction_score) AS satisfaction_score
FROM ({{csv_sink}})
