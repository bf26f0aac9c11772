SELECT day_id_day, day_id_day_comp,
    CAST(year(day_id_day) AS INTEGER) AS year, CAST(month(day_id_day) AS INTEGER) AS month,
    CAST(weekofyear(day_id_day) AS INTEGER) AS week
FROM day_calendar
WHERE day_id_day BETWEEN DATE '2023-01-01' AND DATE '2023-03-31'
