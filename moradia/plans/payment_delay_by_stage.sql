-- Days from the project's start to each paid payment, per stage, over payment and project-row pairs.
WITH pairs AS (
    SELECT g.etapa, g.d - s.dt_inicio AS dias
    FROM (SELECT id_projeto, etapa,
                 CASE WHEN regexp_full_match(dt_pagamento, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                      THEN try_strptime(dt_pagamento, '%Y-%m-%d')::DATE END AS d
          FROM pagamentos WHERE status_pagamento = 'Pago' AND id_projeto IS NOT NULL) g
    JOIN (SELECT id_projeto,
                 CASE WHEN regexp_full_match(dt_inicio, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                      THEN try_strptime(dt_inicio, '%Y-%m-%d')::DATE END AS dt_inicio
          FROM projetos) s
        ON g.id_projeto = s.id_projeto
    WHERE g.d IS NOT NULL AND s.dt_inicio IS NOT NULL
)
SELECT etapa, count(*)::BIGINT AS pagamentos, sum(dias)::DOUBLE / count(*) AS media_dias,
       max(dias)::BIGINT AS max_dias, count(*) FILTER (WHERE dias < 0)::BIGINT AS pagamentos_antes_inicio
FROM pairs
GROUP BY etapa
