-- Per project and month: paid amount, running paid amount and its percent of the contracted value.
WITH monthly AS (
    SELECT id_projeto, date_trunc('month', d)::DATE AS mes, sum(valor_pago) AS pago_no_mes
    FROM (SELECT id_projeto, valor_pago,
                 CASE WHEN regexp_full_match(dt_pagamento, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                      THEN try_strptime(dt_pagamento, '%Y-%m-%d')::DATE END AS d
          FROM pagamentos
          WHERE status_pagamento = 'Pago' AND id_projeto IS NOT NULL)
    WHERE d IS NOT NULL
    GROUP BY id_projeto, mes
),
curve AS (
    SELECT *, sum(pago_no_mes) OVER (PARTITION BY id_projeto ORDER BY mes
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pago_acumulado
    FROM monthly
)
SELECT c.id_projeto, c.mes, c.pago_no_mes::DECIMAL(28,2) AS pago_no_mes, c.pago_acumulado::DECIMAL(38,2) AS pago_acumulado,
       p.valor_total,
       CASE WHEN p.valor_total <> 0 THEN c.pago_acumulado::DOUBLE * 100.0 / p.valor_total::DOUBLE END
           AS percentual_acumulado
FROM curve c JOIN projetos p ON c.id_projeto = p.id_projeto
