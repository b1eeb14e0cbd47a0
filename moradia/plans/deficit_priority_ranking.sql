-- Per municipality with a state: deficit left after delivered and active planned units, ranked in its state.
WITH per_city AS (
    SELECT id_municipio, sum(unidades_entregues) AS entregues,
           sum(greatest(unidades_previstas - coalesce(unidades_entregues, 0), 0)) FILTER (WHERE situacao IN ('Em execução', 'Contratado')) AS previstas
    FROM projetos
    WHERE id_municipio IS NOT NULL
    GROUP BY id_municipio
),
ranked AS (
    SELECT m.id_municipio, m.nome_municipio, m.uf, m.deficit_habitacional,
           coalesce(c.entregues, 0)::BIGINT AS unidades_entregues,
           coalesce(c.previstas, 0)::BIGINT AS unidades_previstas_ativas,
           m.deficit_habitacional - coalesce(c.entregues, 0)::BIGINT - coalesce(c.previstas, 0)::BIGINT AS lacuna
    FROM municipios m LEFT JOIN per_city c ON m.id_municipio = c.id_municipio
    WHERE m.uf IS NOT NULL
)
SELECT *, (row_number() OVER (PARTITION BY uf ORDER BY lacuna DESC NULLS LAST, id_municipio))::BIGINT AS posicao_na_uf
FROM ranked
