SELECT range::INT AS day_int,
       DATE '2022-12-31' + day_int AS calendar_date,
       year(calendar_date)::INT AS year,
       month(calendar_date)::INT AS month,
       weekofyear(calendar_date)::INT AS week_of_year,
       ceil(day_int / 7)::INT AS week_num,
       week_num <= 16 AS is_rampup,
       week_num >= 102 AS is_truncation
FROM range(1, 712)
