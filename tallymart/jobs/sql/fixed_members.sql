WITH sold AS (FROM fact_keys WHERE in_calendar),
days AS (
    SELECT strftime(day, '%Y%m%d')::BIGINT AS sk, day::DATE AS day
    FROM range(DATE '2016-01-01', DATE '2020-01-01', INTERVAL 1 DAY) calendar (day)
    UNION ALL
    SELECT -1, DATE '1900-01-01'
),
unknown_code (sk, code, label) AS (VALUES (-1, 'N/A', 'Não Aplicável'))
SELECT 'dim_data' AS table_name, sk AS member_key, NULL::VARCHAR AS code, NULL::VARCHAR AS label,
       day AS data_completa, day(day)::INT AS dia, month(day)::INT AS mes, year(day)::INT AS ano,
       quarter(day)::INT AS trimestre,
       -- Portuguese names of the weekdays, from Sunday, and of the months
       if(sk < 0, 'N/A', ['Domingo', 'Segunda-feira', 'Terça-feira', 'Quarta-feira',
           'Quinta-feira', 'Sexta-feira', 'Sábado'][dayofweek(day) + 1]) AS dia_semana,
       if(sk < 0, 'N/A', ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho',
           'Agosto', 'Setembro', 'Outubro', 'Novembro', 'Dezembro'][month(day)]) AS nome_mes,
       isodow(day) >= 6 AS flag_fim_semana,
       (SELECT count(*) FROM sold WHERE sk_data_compra = sk) AS fact_rows
FROM days
UNION ALL BY NAME
SELECT 'dim_status_pedido' AS table_name, sk AS member_key, code, label,
       (SELECT count(*) FROM sold WHERE sk_status_pedido = sk) AS fact_rows
FROM (FROM statuses UNION ALL FROM unknown_code)
UNION ALL BY NAME
SELECT 'dim_pagamento' AS table_name, sk AS member_key, code, label,
       (SELECT count(*) FROM sold WHERE sk_pagamento = sk) AS fact_rows
FROM (FROM payment_types UNION ALL FROM unknown_code)
