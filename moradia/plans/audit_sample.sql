-- Paid payments laid end to end; those under a point at 5, 15, 25 ... million reais.
WITH line AS (
    SELECT id_pagamento, id_projeto, etapa, valor_pago, dt_pagamento,
           SUM(valor_pago) OVER (
               ORDER BY id_pagamento NULLS FIRST, id_projeto NULLS FIRST, etapa NULLS FIRST, valor_pago, dt_pagamento NULLS FIRST
               ROWS UNBOUNDED PRECEDING
           )::DECIMAL(28,2) AS acumulado
    FROM pagamentos
    WHERE status_pagamento = 'Pago' AND valor_pago > 0
), counted AS (
    SELECT *, ((acumulado * 100)::HUGEINT + 500000000) // 1000000000 - (((acumulado - valor_pago) * 100)::HUGEINT + 500000000) // 1000000000 AS pontos
    FROM line
)
SELECT * REPLACE (pontos::BIGINT AS pontos) FROM counted WHERE pontos > 0
