SELECT row_ord,
       list_reduce([('0x' || digit)::INT FOR digit IN string_split(md5(coalesce(patient_id::VARCHAR, 'nan')), '')],
                   lambda rest, digit: (rest * 16 + digit) % 100000) AS hash_bucket
FROM appointments
