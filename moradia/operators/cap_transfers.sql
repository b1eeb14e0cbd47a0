-- Transfers above the contracted value, labelled and capped at it.
SELECT id_projeto, valor_total,
       CASE WHEN valor_repassado > valor_total THEN valor_total ELSE valor_repassado END AS valor_repassado,
       CASE WHEN valor_repassado > valor_total THEN 'Valor Inconsistente' ELSE 'Valor Consistente' END
           AS flag_inconsistencia_valor
FROM projetos
