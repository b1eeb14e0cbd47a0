-- Count, sum and mean amount of all payments per stage and status.
SELECT etapa, status_pagamento, count(*)::BIGINT AS pagamentos, sum(valor_pago) AS soma_valores,
       CASE WHEN count(valor_pago) <> 0 THEN sum(valor_pago)::DOUBLE * 1.0 / count(valor_pago)::DOUBLE END AS ticket_medio
FROM pagamentos
GROUP BY etapa, status_pagamento
