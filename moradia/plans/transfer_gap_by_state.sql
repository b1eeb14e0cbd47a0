-- Per state: recorded transfers against paid payments of its projects, and projects that disagree.
WITH paid AS (
    SELECT id_projeto, sum(valor_pago) AS s
    FROM pagamentos
    WHERE status_pagamento = 'Pago' AND id_projeto IS NOT NULL
    GROUP BY id_projeto
),
recon AS (
    SELECT p.id_municipio, p.valor_repassado, coalesce(paid.s, 0)::DECIMAL(28,2) AS pago,
           p.valor_repassado - coalesce(paid.s, 0)::DECIMAL(28,2) AS diferenca
    FROM projetos p LEFT JOIN paid ON p.id_projeto = paid.id_projeto
)
SELECT m.uf, count(*)::BIGINT AS projetos, sum(r.valor_repassado)::DECIMAL(28,2) AS valor_repassado,
       sum(r.pago)::DECIMAL(28,2) AS valor_pago_total,
       count(*) FILTER (WHERE r.diferenca <> 0)::BIGINT AS projetos_divergentes
FROM recon r JOIN municipios m ON r.id_municipio = m.id_municipio
GROUP BY m.uf
