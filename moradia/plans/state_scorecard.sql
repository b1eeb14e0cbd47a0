-- Overview, delivery efficiency and deficit coverage side by side per state.
SELECT c.uf, o.total_projetos, o.total_porcentagem, e.taxa_conclusao, e.media_dias_execucao,
       c.unidades_entregues, c.deficit_habitacional, c.percentual_cobertura
FROM (SELECT d.uf, coalesce(e.u, 0)::BIGINT AS unidades_entregues, d.deficit_habitacional,
           CASE WHEN d.deficit_habitacional <> 0 THEN coalesce(e.u, 0)::DOUBLE * 100.0 / d.deficit_habitacional::DOUBLE END AS percentual_cobertura
    FROM (SELECT uf, coalesce(sum(deficit_habitacional), 0)::BIGINT AS deficit_habitacional
          FROM municipios WHERE uf IS NOT NULL GROUP BY uf) d
    LEFT JOIN (SELECT m.uf, sum(p.unidades_entregues) AS u
               FROM projetos p JOIN municipios m ON p.id_municipio = m.id_municipio
               WHERE m.uf IS NOT NULL GROUP BY m.uf) e
        ON d.uf = e.uf) c
LEFT JOIN (
WITH g AS (
    SELECT m.uf, count(p.id_projeto)::BIGINT AS total_projetos,
           sum(p.unidades_previstas)::BIGINT AS total_unidades_previstas,
           sum(p.unidades_entregues)::BIGINT AS total_unidades_entregues
    FROM projetos p JOIN municipios m ON p.id_municipio = m.id_municipio
    GROUP BY m.uf
)
SELECT *, CASE WHEN total_unidades_previstas <> 0 THEN (sign(total_unidades_entregues) * sign(total_unidades_previstas) * ((abs(total_unidades_entregues)::HUGEINT * 20000 + abs(total_unidades_previstas)::HUGEINT) // (2 * abs(total_unidades_previstas)::HUGEINT)))::DOUBLE / 100 END AS total_porcentagem
FROM g
) o ON c.uf = o.uf
LEFT JOIN (SELECT uf, c::BIGINT AS total_projetos_concluidos, e::BIGINT AS total_projetos_execucao,
           media::DOUBLE AS media_dias_execucao, CASE WHEN (c + e) <> 0 THEN c::DOUBLE * 100.0 / (c + e)::DOUBLE END AS taxa_conclusao
    FROM (
        SELECT m.uf,
               count(*) FILTER (WHERE p.situacao = 'Concluído') AS c,
               count(*) FILTER (WHERE p.situacao = 'Em execução') AS e,
               avg(p.dt_conclusao_real - p.dt_inicio) FILTER (WHERE p.situacao = 'Concluído') AS media
        FROM (SELECT id_projeto, id_municipio, nome_projeto, programa, modalidade, tipologia, situacao,
           unidades_previstas, unidades_entregues, valor_total,
           CASE WHEN valor_repassado > valor_total THEN valor_total ELSE valor_repassado END AS valor_repassado,
           dt_inicio, dt_conclusao_prevista, dt_conclusao_real,
           (dt_conclusao_real IS NOT NULL AND situacao IS DISTINCT FROM 'Concluído') AS flag_inconsistencia,
           CASE WHEN valor_repassado > valor_total THEN 'Valor Inconsistente' ELSE 'Valor Consistente' END
               AS flag_inconsistencia_valor
    FROM (SELECT * REPLACE (
              CASE WHEN regexp_full_match(dt_inicio, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(dt_inicio, '%Y-%m-%d')::DATE END AS dt_inicio,
              CASE WHEN regexp_full_match(dt_conclusao_prevista, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(dt_conclusao_prevista, '%Y-%m-%d')::DATE END AS dt_conclusao_prevista,
              CASE WHEN regexp_full_match(dt_conclusao_real, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(dt_conclusao_real, '%Y-%m-%d')::DATE END AS dt_conclusao_real)
          FROM projetos)) p JOIN municipios m ON p.id_municipio = m.id_municipio
        WHERE m.uf IS NOT NULL
        GROUP BY m.uf)) e ON c.uf = e.uf
