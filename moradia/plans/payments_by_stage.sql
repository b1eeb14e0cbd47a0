-- Count, sum and mean amount of paid payments per stage.
SELECT etapa, count(*)::BIGINT AS total_pagamentos_pago, sum(valor_pago) AS soma_valores_pg,
       CASE WHEN count(valor_pago) <> 0 THEN sum(valor_pago)::DOUBLE * 1.0 / count(valor_pago)::DOUBLE END AS ticket_med
FROM pagamentos
WHERE status_pagamento = 'Pago'
GROUP BY etapa
