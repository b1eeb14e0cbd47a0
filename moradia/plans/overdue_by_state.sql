-- Overdue projects under way per state: count, mean and max days late, value.
SELECT uf, count(*)::BIGINT AS projetos_atrasados, avg(dias_atraso)::DOUBLE AS media_dias_atraso,
       max(dias_atraso)::BIGINT AS max_dias_atraso, sum(valor_total)::DECIMAL(28,2) AS valor_total_atrasado
FROM (SELECT p.nome_projeto, m.nome_municipio, m.uf, p.due AS dt_conclusao_prevista,
           (DATE '2026-05-01' - p.due)::BIGINT AS dias_atraso, p.valor_total
    FROM (SELECT *, CASE WHEN regexp_full_match(dt_conclusao_prevista, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(dt_conclusao_prevista, '%Y-%m-%d')::DATE END AS due FROM projetos WHERE situacao = 'Em execução') p
    JOIN municipios m ON p.id_municipio = m.id_municipio
    WHERE p.due < DATE '2026-05-01')
GROUP BY uf
