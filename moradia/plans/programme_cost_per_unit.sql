-- Per programme and dwelling type: contracted value per planned and per delivered unit.
WITH g AS (
    SELECT programa, tipologia, count(*)::BIGINT AS projetos, sum(valor_total)::DECIMAL(28,2) AS valor_total,
           sum(unidades_previstas)::BIGINT AS unidades_previstas, sum(unidades_entregues)::BIGINT AS unidades_entregues
    FROM projetos
    GROUP BY programa, tipologia
)
SELECT *,
       CASE WHEN unidades_previstas <> 0 THEN valor_total::DOUBLE * 1.0 / unidades_previstas::DOUBLE END
           AS valor_por_unidade_prevista,
       CASE WHEN unidades_entregues <> 0 THEN valor_total::DOUBLE * 1.0 / unidades_entregues::DOUBLE END
           AS valor_por_unidade_entregue
FROM g
