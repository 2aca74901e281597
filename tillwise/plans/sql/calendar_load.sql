-- uses: calendar_days
SELECT *, (SELECT count(*) FROM fact_transactions WHERE day = day_int) AS n_lines
FROM calendar_days
