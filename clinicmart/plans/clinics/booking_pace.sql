WITH latest AS (
    SELECT * FROM appointments WHERE appointment_id IS NOT NULL
    QUALIFY row_ord = max(row_ord) OVER (PARTITION BY appointment_id)
), seen AS (
    SELECT *, date_trunc('week', appointment_day)::DATE - unnest([0, 7, 14, 21]) AS as_of_date
    FROM latest
    WHERE clinic_id IS NOT NULL AND scheduled_day IS NOT NULL AND appointment_day IS NOT NULL
), books AS (
    SELECT clinic_id, as_of_date, count(*) AS final_appointments, count(*) FILTER (scheduled_day < as_of_date) AS on_books,
           coalesce(sum(base_price) FILTER (scheduled_day < as_of_date), 0)::BIGINT AS booked_value,
           count(*) FILTER (scheduled_day < as_of_date AND no_show = 'Yes') AS later_no_shows
    FROM seen LEFT JOIN treatments USING (treatment_id)
    GROUP BY clinic_id, as_of_date
)
SELECT books.*, earlier.on_books AS prior_year_on_books, books.on_books / nullif(earlier.on_books, 0) AS pace_ratio
FROM books
LEFT JOIN books AS earlier ON earlier.clinic_id = books.clinic_id AND earlier.as_of_date = books.as_of_date - 364
