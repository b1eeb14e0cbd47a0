-- Per project: paid construction stages, and those first paid before an earlier stage was.
WITH firsts AS (
    SELECT id_projeto, etapa,
           list_position(['Início de Obra', 'Fundação', 'Estrutura', 'Cobertura', 'Acabamento', 'Entrega'], etapa)
               AS ordem,
           min(CASE WHEN regexp_full_match(dt_pagamento, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                    THEN try_strptime(dt_pagamento, '%Y-%m-%d')::DATE END) AS primeiro
    FROM pagamentos
    WHERE status_pagamento = 'Pago' AND id_projeto IS NOT NULL
      AND etapa IN ('Início de Obra', 'Fundação', 'Estrutura', 'Cobertura', 'Acabamento', 'Entrega')
      AND regexp_full_match(dt_pagamento, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
      AND try_strptime(dt_pagamento, '%Y-%m-%d') IS NOT NULL
    GROUP BY id_projeto, etapa
),
flagged AS (
    SELECT *, coalesce(primeiro < max(primeiro) OVER (
                  PARTITION BY id_projeto ORDER BY ordem ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), FALSE)
              AS fora
    FROM firsts
)
SELECT id_projeto, count(*)::BIGINT AS etapas_pagas, count(*) FILTER (WHERE fora)::BIGINT AS etapas_fora_de_ordem,
       arg_min(etapa, ordem) FILTER (WHERE fora) AS primeira_etapa_fora_de_ordem
FROM flagged
GROUP BY id_projeto
