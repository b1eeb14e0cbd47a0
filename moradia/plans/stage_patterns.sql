-- Orders of two or more stages that at least 5 % of the projects with paid stages follow, longer ones grown from shorter ones.
WITH RECURSIVE first_paid AS (
    SELECT id_projeto, etapa, MIN(try_strptime(dt_pagamento, '%Y-%m-%d')) AS dia
    FROM pagamentos
    WHERE status_pagamento = 'Pago' AND etapa IS NOT NULL
      AND regexp_full_match(dt_pagamento, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND try_strptime(dt_pagamento, '%Y-%m-%d') IS NOT NULL
      AND id_projeto IN (SELECT id_projeto FROM projetos WHERE id_projeto IS NOT NULL)
    GROUP BY ALL
), ends AS (
    SELECT id_projeto,
           CASE WHEN regexp_full_match(dt_conclusao_prevista, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(dt_conclusao_prevista, '%Y-%m-%d') END AS planned,
           CASE WHEN situacao = 'Concluído' AND regexp_full_match(dt_conclusao_real, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(dt_conclusao_real, '%Y-%m-%d')
                WHEN situacao IN ('Em execução', 'Contratado') THEN DATE '2026-05-01' END AS ended
    FROM projetos
), late AS (
    SELECT id_projeto, BOOL_OR(COALESCE(planned < ended, FALSE)) AS atrasado FROM ends GROUP BY id_projeto
), chains AS (
    SELECT id_projeto, etapa AS padrao, dia, 1 AS n FROM first_paid
    UNION ALL
    SELECT id_projeto, c.padrao || ' > ' || f.etapa, f.dia, n + 1 FROM chains c JOIN first_paid f USING (id_projeto) WHERE f.dia > c.dia
)
SELECT padrao, COUNT(*) AS projetos, 100.0 * COUNT(*) FILTER (atrasado) / COUNT(*) AS percentual_atrasado
FROM chains JOIN late USING (id_projeto)
WHERE n > 1
GROUP BY padrao
HAVING COUNT(*) >= 0.05 * (SELECT COUNT(DISTINCT id_projeto) FROM first_paid)
