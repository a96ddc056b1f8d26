SELECT * FROM ({{table_manifest}}) WHERE table_name IN ('appointments', 'clinics', 'treatments')
