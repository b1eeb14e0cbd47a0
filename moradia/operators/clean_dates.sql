-- Projects with the three date columns parsed strictly as yyyy-M-d.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(dt_inicio, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(dt_inicio, '%Y-%m-%d')::DATE END AS dt_inicio,
    CASE WHEN regexp_full_match(dt_conclusao_prevista, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(dt_conclusao_prevista, '%Y-%m-%d')::DATE END AS dt_conclusao_prevista,
    CASE WHEN regexp_full_match(dt_conclusao_real, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(dt_conclusao_real, '%Y-%m-%d')::DATE END AS dt_conclusao_real
)
FROM projetos
