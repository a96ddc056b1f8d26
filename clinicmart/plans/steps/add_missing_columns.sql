SELECT *, NULL::DATE AS loaded_on FROM appointments_raw
