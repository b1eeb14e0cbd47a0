-- Indicators A to D stacked into one sparse report tagged by section.
SELECT uf, total_projetos_concluidos, total_projetos_execucao, media_dias_execucao, taxa_conclusao,
       'Indicador A' AS secao, NULL::VARCHAR AS nome_municipio, NULL::DECIMAL(28,2) AS valor_total,
       NULL::VARCHAR AS modalidade, NULL::DOUBLE AS percentual, NULL::BIGINT AS unidades_entregues,
       NULL::BIGINT AS deficit_habitacional, NULL::DOUBLE AS percentual_cobertura, NULL::BIGINT AS id_projeto,
       NULL::VARCHAR AS nome_projeto, NULL::VARCHAR AS programa, NULL::VARCHAR AS situacao,
       NULL::DECIMAL(18,2) AS valor_repassado, NULL::DOUBLE AS percentual_repasse,
       NULL::DATE AS dt_conclusao_prevista, NULL::BOOLEAN AS atrasado, NULL::VARCHAR AS risco
FROM (SELECT uf, c::BIGINT AS total_projetos_concluidos, e::BIGINT AS total_projetos_execucao,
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
        GROUP BY m.uf))
UNION ALL
SELECT uf, NULL, NULL, NULL, NULL, 'Indicador B - Top 10 Municípios', nome_municipio, valor_total,
       NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM (SELECT m.nome_municipio, m.uf, coalesce(sum(p.valor_total), 0)::DECIMAL(28,2) AS valor_total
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
    WHERE m.nome_municipio IS NOT NULL AND m.uf IS NOT NULL
    GROUP BY m.nome_municipio, m.uf
    ORDER BY valor_total DESC, nome_municipio, uf
    LIMIT 10)
UNION ALL
SELECT NULL, NULL, NULL, NULL, NULL, 'Indicador B - Modalidade', NULL, valor_total,
       modalidade, percentual, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM (SELECT modalidade, coalesce(sum(valor_total), 0)::DECIMAL(28,2) AS valor_total,
           coalesce(CASE WHEN (SELECT sum(valor_total) FROM projetos) <> 0 THEN coalesce(sum(valor_total), 0)::DOUBLE * 100.0 / (SELECT sum(valor_total) FROM projetos)::DOUBLE END, 0.0) AS percentual
    FROM projetos
    WHERE modalidade IS NOT NULL
    GROUP BY modalidade)
UNION ALL
SELECT uf, NULL, NULL, NULL, NULL, 'Indicador C', NULL, NULL, NULL, NULL, unidades_entregues,
       deficit_habitacional, percentual_cobertura, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM (SELECT d.uf, coalesce(e.u, 0)::BIGINT AS unidades_entregues, d.deficit_habitacional,
           CASE WHEN d.deficit_habitacional <> 0 THEN coalesce(e.u, 0)::DOUBLE * 100.0 / d.deficit_habitacional::DOUBLE END AS percentual_cobertura
    FROM (SELECT uf, coalesce(sum(deficit_habitacional), 0)::BIGINT AS deficit_habitacional
          FROM municipios WHERE uf IS NOT NULL GROUP BY uf) d
    LEFT JOIN (SELECT m.uf, sum(p.unidades_entregues) AS u
               FROM projetos p JOIN municipios m ON p.id_municipio = m.id_municipio
               WHERE m.uf IS NOT NULL GROUP BY m.uf) e
        ON d.uf = e.uf)
UNION ALL
SELECT uf, NULL, NULL, NULL, NULL, 'Indicador D', nome_municipio, valor_total, modalidade, NULL, NULL,
       NULL, NULL, id_projeto, nome_projeto, programa, situacao, valor_repassado, percentual_repasse,
       dt_conclusao_prevista, atrasado, risco
FROM (SELECT id_projeto, nome_projeto, nome_municipio, uf, programa, modalidade, situacao, valor_total,
           valor_repassado, CASE WHEN valor_total <> 0 THEN valor_repassado::DOUBLE * 100.0 / valor_total::DOUBLE END AS percentual_repasse,
           dt_conclusao_prevista, late AS atrasado,
           CASE WHEN late AND (low OR large) THEN 'Alto' WHEN late OR low OR large THEN 'Médio' ELSE 'Baixo' END AS risco
    FROM (
        SELECT p.*, m.nome_municipio, m.uf,
               coalesce(p.dt_conclusao_prevista < DATE '2026-05-01', FALSE) AS late,
               (p.valor_total IS NULL OR p.valor_total = 0 OR coalesce(
                    CASE WHEN p.valor_total > 0 THEN p.valor_repassado * 2 < p.valor_total
                         ELSE p.valor_repassado * 2 > p.valor_total END, FALSE)) AS low,
               coalesce(p.valor_total >= 10000000, FALSE) AS large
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
          FROM projetos)) p LEFT JOIN municipios m ON p.id_municipio = m.id_municipio
        WHERE p.situacao IN ('Em execução', 'Contratado')))
