-- Per programme: actual minus planned completion, in days, of completed projects with both dates valid.
WITH d AS (
    SELECT programa,
           (CASE WHEN regexp_full_match(dt_conclusao_real, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                 THEN try_strptime(dt_conclusao_real, '%Y-%m-%d')::DATE END)
         - (CASE WHEN regexp_full_match(dt_conclusao_prevista, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                 THEN try_strptime(dt_conclusao_prevista, '%Y-%m-%d')::DATE END) AS dias
    FROM projetos
    WHERE situacao = 'Concluído'
)
SELECT programa, count(*)::BIGINT AS projetos, avg(dias)::DOUBLE AS media_dias_atraso,
       max(dias)::BIGINT AS max_dias_atraso, count(*) FILTER (WHERE dias <= 0)::BIGINT AS no_prazo
FROM d
WHERE dias IS NOT NULL
GROUP BY programa
