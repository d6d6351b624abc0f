WITH months AS (
    SELECT unnest(
        generate_series(date_trunc('month', min(purchase)), max(purchase), INTERVAL 1 MONTH)
    )
        AS first_day
    FROM facts
), totals AS (
    SELECT first_day::DATE AS mes_referencia, count(DISTINCT order_id) AS qtd_pedidos,
           ifnull(sum(price), 0)::DECIMAL(20, 2) AS receita_total
    FROM months LEFT JOIN facts ON first_day = date_trunc('month', purchase)
    GROUP BY ALL
)
SELECT *, (sum(receita_total) OVER in_time)::DECIMAL(20, 2) AS cumulative_revenue,
       receita_total / nullif(lag(receita_total, 1) OVER in_time, 0) AS growth_on_month,
       receita_total / nullif(lag(receita_total, 12) OVER in_time, 0) AS growth_on_year
FROM totals
WINDOW in_time AS (ORDER BY mes_referencia)
