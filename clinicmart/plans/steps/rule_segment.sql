SELECT row_ord,
       CASE WHEN gender = 'F' AND age < 40 THEN 'young_female' WHEN scholarship = 1 THEN 'scholarship'
            ELSE 'default' END AS channel_segment
FROM appointments
