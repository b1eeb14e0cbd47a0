-- Cleaned projects: dates parsed, status-conflict flag, transfers capped and labelled.
SELECT id_projeto, id_municipio, nome_projeto, programa, modalidade, tipologia, situacao,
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
          FROM projetos)
