-- Count and amount of paid payments per month of payment date and stage.
SELECT date_trunc('month', CASE WHEN regexp_full_match(dt_pagamento, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                           THEN try_strptime(dt_pagamento, '%Y-%m-%d')::DATE END)::DATE AS mes,
       etapa, count(*)::BIGINT AS pagamentos, sum(valor_pago)::DECIMAL(28,2) AS valor_pago
FROM pagamentos
WHERE status_pagamento = 'Pago'
GROUP BY ALL
