-- Per state and income band: beneficiaries, and those housed by a project targeting their band.
WITH b AS (
    SELECT id_projeto,
           CASE WHEN renda_mensal IS NULL THEN NULL WHEN renda_mensal <= 2640 THEN 'Faixa 1'
                WHEN renda_mensal <= 4400 THEN 'Faixa 2' ELSE 'Faixa 3' END AS faixa_renda
    FROM beneficiarios
)
SELECT m.uf, b.faixa_renda, count(*)::BIGINT AS beneficiarios,
       count(*) FILTER (WHERE p.modalidade = b.faixa_renda)::BIGINT AS na_faixa_do_projeto
FROM b
JOIN projetos p ON b.id_projeto = p.id_projeto
JOIN municipios m ON p.id_municipio = m.id_municipio
GROUP BY m.uf, b.faixa_renda
