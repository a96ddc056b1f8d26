WITH buckets AS (
    SELECT DISTINCT patient_id,
           [list_reduce([('0x' || digit)::INT FOR digit IN string_split(md5(patient_id || suffix), '')],
                        lambda rest, digit: (rest * 16 + digit) % 100000)
            FOR suffix IN ['', '.0']] AS bucket
    FROM appointments_raw
    WHERE patient_id IS NOT NULL
), slots AS (
    SELECT *, [1 + len([e FOR e IN [20000, 42500, 55000, 67500, 78750] IF e < b]) FOR b IN bucket] AS slots
    FROM buckets
)
SELECT patient_id, bucket[1] AS hash_bucket, slots[1]::INT AS slot,
       bucket[2] AS float_bucket, slots[2]::INT AS float_slot
FROM slots
