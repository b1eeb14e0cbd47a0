WITH people AS (
    SELECT regexp_replace(translate(cpf, '０１２３４５６７８９', '0123456789'), '[^0-9]', '', 'g') AS cpf, id_projeto,
           CASE WHEN renda_mensal <= 2640 THEN 'Faixa 1' WHEN renda_mensal <= 4400 THEN 'Faixa 2' WHEN renda_mensal IS NOT NULL THEN 'Faixa 3' END AS faixa_renda
    FROM beneficiarios
), housed AS (
    SELECT cpf, faixa_renda, programa, uf, m.id_municipio
    FROM people JOIN projetos USING (id_projeto) LEFT JOIN municipios AS m ON m.id_municipio = projetos.id_municipio
    WHERE length(cpf) = 11 AND cpf <> repeat(cpf[1], 11)
), by_municipality AS (
    SELECT uf, id_municipio, programa, faixa_renda, COUNT(DISTINCT cpf) AS pessoas
    FROM housed WHERE id_municipio IS NOT NULL GROUP BY ALL HAVING pessoas >= 10
), after_municipality AS (
    SELECT * FROM housed AS h WHERE NOT EXISTS (
        SELECT 1 FROM by_municipality AS g
        WHERE g.id_municipio = h.id_municipio AND g.programa IS NOT DISTINCT FROM h.programa AND g.faixa_renda IS NOT DISTINCT FROM h.faixa_renda)
), by_state AS (
    SELECT uf, programa, faixa_renda, COUNT(DISTINCT cpf) AS pessoas
    FROM after_municipality WHERE uf IS NOT NULL GROUP BY ALL HAVING pessoas >= 10
), after_state AS (
    SELECT * FROM after_municipality AS h WHERE NOT EXISTS (
        SELECT 1 FROM by_state AS g
        WHERE g.uf = h.uf AND g.programa IS NOT DISTINCT FROM h.programa AND g.faixa_renda IS NOT DISTINCT FROM h.faixa_renda)
)
SELECT 'municipio' AS nivel, uf, id_municipio, programa, faixa_renda, pessoas FROM by_municipality
UNION ALL
SELECT 'uf', uf, NULL, programa, faixa_renda, pessoas FROM by_state
UNION ALL
SELECT 'brasil', NULL, NULL, programa, faixa_renda, COUNT(DISTINCT cpf) AS pessoas FROM after_state GROUP BY ALL HAVING pessoas >= 10
