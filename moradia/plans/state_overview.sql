-- Projects, planned and delivered units and percent delivered per state.
WITH g AS (
    SELECT m.uf, count(p.id_projeto)::BIGINT AS total_projetos,
           sum(p.unidades_previstas)::BIGINT AS total_unidades_previstas,
           sum(p.unidades_entregues)::BIGINT AS total_unidades_entregues
    FROM projetos p JOIN municipios m ON p.id_municipio = m.id_municipio
    GROUP BY m.uf
)
SELECT *, CASE WHEN total_unidades_previstas <> 0 THEN (sign(total_unidades_entregues) * sign(total_unidades_previstas) * ((abs(total_unidades_entregues)::HUGEINT * 20000 + abs(total_unidades_previstas)::HUGEINT) // (2 * abs(total_unidades_previstas)::HUGEINT)))::DOUBLE / 100 END AS total_porcentagem
FROM g
ORDER BY total_porcentagem DESC NULLS LAST
