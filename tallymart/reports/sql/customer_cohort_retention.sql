WITH visits AS (
    SELECT customer_unique_id AS person, purchase,
           date_trunc('month', min(purchase) OVER (PARTITION BY person))::DATE AS cohort_month
    FROM facts JOIN customers USING (customer_id)
    WHERE person IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT person) AS cohort_size FROM visits GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, purchase)::INT AS months_since,
       count(DISTINCT person) AS active_persons, cohort_size,
       round((100000 * active_persons // cohort_size) * 0.001, 2) AS pct_active
FROM visits JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
