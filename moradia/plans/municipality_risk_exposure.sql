-- Active contracted value by risk class against the housing deficit, per municipality.
WITH r AS (
SELECT id_projeto, id_municipio, nome_projeto, nome_municipio, uf, programa, modalidade, situacao, valor_total,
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
        WHERE p.situacao IN ('Em execução', 'Contratado'))
),
g AS (
    SELECT id_municipio, count(*)::BIGINT AS projetos_ativos,
           sum(valor_total) FILTER (WHERE risco = 'Alto') AS a,
           sum(valor_total) FILTER (WHERE risco = 'Médio') AS m,
           sum(valor_total) FILTER (WHERE risco = 'Baixo') AS b
    FROM r WHERE id_municipio IS NOT NULL GROUP BY id_municipio
)
SELECT g.id_municipio, mu.nome_municipio, mu.uf, mu.deficit_habitacional, g.projetos_ativos,
       coalesce(g.a, 0)::DECIMAL(28,2) AS valor_alto, coalesce(g.m, 0)::DECIMAL(28,2) AS valor_medio,
       coalesce(g.b, 0)::DECIMAL(28,2) AS valor_baixo
FROM g JOIN municipios mu ON g.id_municipio = mu.id_municipio
