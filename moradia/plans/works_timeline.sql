-- Per state and month: works started, finished and under way at the month's end.
WITH works AS (
    SELECT uf, inicio, CASE WHEN situacao = 'Concluído' THEN fim END AS fim, valor_total
    FROM (SELECT *, CASE WHEN regexp_full_match(dt_inicio, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(dt_inicio, '%Y-%m-%d')::DATE END AS inicio,
                 CASE WHEN regexp_full_match(dt_conclusao_real, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(dt_conclusao_real, '%Y-%m-%d')::DATE END AS fim
          FROM projetos LEFT JOIN municipios USING (id_municipio))
    WHERE inicio IS NOT NULL AND (situacao = 'Em execução' OR (situacao = 'Concluído' AND fim >= inicio))
), months AS (
    SELECT UNNEST(generate_series(DATE_TRUNC('month', (SELECT MIN(inicio) FROM works)), DATE '2026-04-01', INTERVAL 1 MONTH))::DATE AS mes
), grid AS (
    SELECT uf, mes, (mes + INTERVAL 1 MONTH)::DATE AS next FROM (SELECT DISTINCT uf FROM works), months
)
SELECT g.uf, mes, COUNT(*) FILTER (inicio >= mes) AS iniciadas, COUNT(*) FILTER (fim >= mes AND fim < next) AS concluidas,
       COUNT(*) FILTER (inicio < next AND (fim IS NULL OR fim >= next)) AS em_obra,
       COALESCE(SUM(valor_total) FILTER (inicio < next AND (fim IS NULL OR fim >= next)), 0)::DECIMAL(28,2) AS valor_em_obra
FROM grid g LEFT JOIN works w ON w.uf IS NOT DISTINCT FROM g.uf AND inicio < next
GROUP BY g.uf, mes
