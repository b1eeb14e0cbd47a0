-- Projects with a valid completion date whose status is not exactly 'Concluído'.
WITH d AS (
    SELECT id_projeto, situacao, CASE WHEN regexp_full_match(dt_conclusao_real, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(dt_conclusao_real, '%Y-%m-%d')::DATE END AS dt_conclusao_real FROM projetos
)
SELECT id_projeto, situacao, dt_conclusao_real,
       (dt_conclusao_real IS NOT NULL AND situacao IS DISTINCT FROM 'Concluído') AS flag_inconsistencia
FROM d
