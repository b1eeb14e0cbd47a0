-- Delivered units against the summed housing deficit per state.
SELECT d.uf, coalesce(e.u, 0)::BIGINT AS unidades_entregues, d.deficit_habitacional,
           CASE WHEN d.deficit_habitacional <> 0 THEN coalesce(e.u, 0)::DOUBLE * 100.0 / d.deficit_habitacional::DOUBLE END AS percentual_cobertura
    FROM (SELECT uf, coalesce(sum(deficit_habitacional), 0)::BIGINT AS deficit_habitacional
          FROM municipios WHERE uf IS NOT NULL GROUP BY uf) d
    LEFT JOIN (SELECT m.uf, sum(p.unidades_entregues) AS u
               FROM projetos p JOIN municipios m ON p.id_municipio = m.id_municipio
               WHERE m.uf IS NOT NULL GROUP BY m.uf) e
        ON d.uf = e.uf
ORDER BY d.uf
