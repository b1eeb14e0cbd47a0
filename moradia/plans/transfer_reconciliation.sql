-- Paid payments per project against the transfer each project row records.
WITH paid AS (
    SELECT id_projeto, count(*) AS n, sum(valor_pago) AS s
    FROM pagamentos
    WHERE status_pagamento = 'Pago' AND id_projeto IS NOT NULL
    GROUP BY id_projeto
)
SELECT p.id_projeto, p.valor_total, p.valor_repassado, coalesce(paid.n, 0)::BIGINT AS pagamentos_pagos,
       coalesce(paid.s, 0)::DECIMAL(28,2) AS valor_pago_total,
       p.valor_repassado - coalesce(paid.s, 0)::DECIMAL(28,2) AS diferenca
FROM projetos p LEFT JOIN paid ON p.id_projeto = paid.id_projeto
