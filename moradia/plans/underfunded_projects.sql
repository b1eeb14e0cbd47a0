-- Projects not cancelled or under review with under half of their value transferred.
WITH p AS (
    SELECT nome_projeto, id_municipio, valor_total, valor_repassado,
           valor_total - valor_repassado AS valor_pendente,
           CASE WHEN (valor_total * 100) <> 0 THEN (sign((valor_repassado * 100)) * sign((valor_total * 100)) * ((abs((valor_repassado * 100))::HUGEINT * 20000 + abs((valor_total * 100))::HUGEINT) // (2 * abs((valor_total * 100))::HUGEINT)))::DOUBLE / 100 END AS valor_percentual
    FROM projetos
    WHERE situacao IS NOT NULL AND situacao NOT IN ('Cancelado', 'Em análise')
)
SELECT p.nome_projeto, m.nome_municipio, m.uf, p.valor_total, p.valor_repassado, p.valor_pendente, p.valor_percentual
FROM p JOIN municipios m ON p.id_municipio = m.id_municipio
WHERE p.valor_percentual < 50
ORDER BY valor_percentual DESC
