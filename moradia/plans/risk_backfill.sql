-- Project-risk classes counted for each first day of the years 2018 to 2026.
SELECT as_of, risco, count(*)::BIGINT AS projetos, count(*) FILTER (WHERE late)::BIGINT AS atrasados
FROM (
    SELECT d.as_of, coalesce(p.due < d.as_of, FALSE) AS late,
           CASE WHEN coalesce(p.due < d.as_of, FALSE) AND (low OR large) THEN 'Alto'
                WHEN coalesce(p.due < d.as_of, FALSE) OR low OR large THEN 'Médio'
                ELSE 'Baixo' END AS risco
    FROM (
        SELECT dt_conclusao_prevista AS due,
               (valor_total IS NULL OR valor_total = 0 OR coalesce(
                    CASE WHEN valor_total > 0 THEN valor_repassado * 2 < valor_total
                         ELSE valor_repassado * 2 > valor_total END, FALSE)) AS low,
               coalesce(valor_total >= 10000000, FALSE) AS large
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
          FROM projetos))
        WHERE situacao IN ('Em execução', 'Contratado')) p
    CROSS JOIN (SELECT unnest([DATE '2018-01-01', DATE '2019-01-01', DATE '2020-01-01', DATE '2021-01-01', DATE '2022-01-01', DATE '2023-01-01', DATE '2024-01-01', DATE '2025-01-01', DATE '2026-01-01']) AS as_of) d)
GROUP BY as_of, risco
