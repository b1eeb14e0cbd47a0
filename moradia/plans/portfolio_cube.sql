-- Totals by state, programme, modality and status, with every subtotal.
SELECT uf, programa, modalidade, situacao, GROUPING(uf, programa, modalidade, situacao)::BIGINT AS nivel, COUNT(*) AS projetos,
       SUM(unidades_previstas)::BIGINT AS unidades_previstas, SUM(unidades_entregues)::BIGINT AS unidades_entregues,
       SUM(valor_total)::DECIMAL(28,2) AS valor_total,
       SUM(CASE WHEN valor_repassado > valor_total THEN valor_total ELSE valor_repassado END)::DECIMAL(28,2) AS valor_repassado
FROM projetos LEFT JOIN municipios USING (id_municipio)
GROUP BY CUBE (uf, programa, modalidade, situacao)
HAVING COUNT(*) > 0
