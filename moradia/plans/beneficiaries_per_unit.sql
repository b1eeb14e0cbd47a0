-- Beneficiary rows housed per delivered dwelling, per project row.
WITH housed AS (
    SELECT id_projeto, count(*) AS n FROM beneficiarios WHERE id_projeto IS NOT NULL GROUP BY id_projeto
)
SELECT p.id_projeto, p.unidades_previstas, p.unidades_entregues, coalesce(h.n, 0)::BIGINT AS beneficiarios,
       CASE WHEN p.unidades_entregues <> 0 THEN coalesce(h.n, 0)::DOUBLE * 1.0 / p.unidades_entregues::DOUBLE END
           AS beneficiarios_por_unidade
FROM projetos p LEFT JOIN housed h ON p.id_projeto = h.id_projeto
