-- Works under way served by cost per missing dwelling until a fifth of their state's cost is spent.
WITH works AS (
    SELECT DISTINCT p.*, m.uf,
           unidades_previstas - unidades_entregues AS unidades_faltantes,
           (valor_total - LEAST(valor_repassado, valor_total))::DECIMAL(18,2) AS custo
    FROM projetos p LEFT JOIN municipios m USING (id_municipio)
    WHERE situacao = 'Em execução' AND valor_repassado IS NOT NULL
), served AS (
    SELECT *, SUM(custo) OVER (PARTITION BY uf) AS total,
           SUM(custo) OVER (
               PARTITION BY uf
               ORDER BY (custo * 100)::HUGEINT * 1000000000000 // unidades_faltantes, id_projeto NULLS FIRST, custo
               ROWS UNBOUNDED PRECEDING
           ) - custo AS gasto
    FROM works
    WHERE unidades_faltantes > 0 AND custo > 0
), given AS (
    SELECT *, LEAST((custo * 100)::HUGEINT, (total * 100)::HUGEINT // 5 - (gasto * 100)::HUGEINT) AS centavos
    FROM served
)
SELECT uf, id_projeto, unidades_faltantes, custo, (centavos::DECIMAL(30,2) / 100)::DECIMAL(18,2) AS valor_destinado, centavos = (custo * 100)::HUGEINT AS completo
FROM given
WHERE centavos > 0
