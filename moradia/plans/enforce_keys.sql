-- Per table: input rows, repeats removed, rows set aside for a conflicting id or a missing reference, and rows kept.
WITH p AS (
    SELECT *, CASE WHEN id_projeto IS NOT NULL AND COUNT(*) OVER (PARTITION BY id_projeto) > 1 THEN 'conflitante'
                   WHEN id_municipio NOT IN (SELECT id_municipio FROM municipios) THEN 'orfa' ELSE 'mantida' END AS motivo
    FROM (SELECT *, COUNT(*) AS copias FROM projetos GROUP BY ALL)
), kept AS (
    SELECT id_projeto FROM p WHERE motivo = 'mantida' AND id_projeto IS NOT NULL
), g AS (
    SELECT *, CASE WHEN id_pagamento IS NOT NULL AND COUNT(*) OVER (PARTITION BY id_pagamento) > 1 THEN 'conflitante'
                   WHEN id_projeto NOT IN (SELECT id_projeto FROM kept) THEN 'orfa' ELSE 'mantida' END AS motivo
    FROM (SELECT *, COUNT(*) AS copias FROM pagamentos GROUP BY ALL)
), b AS (
    SELECT *, CASE WHEN id_beneficiario IS NOT NULL AND COUNT(*) OVER (PARTITION BY id_beneficiario) > 1 THEN 'conflitante'
                   WHEN id_projeto NOT IN (SELECT id_projeto FROM kept) THEN 'orfa' ELSE 'mantida' END AS motivo
    FROM (SELECT *, COUNT(*) AS copias FROM beneficiarios GROUP BY ALL)
), rows AS (
    SELECT 'projetos' AS tabela, copias, motivo FROM p
    UNION ALL SELECT 'pagamentos', copias, motivo FROM g
    UNION ALL SELECT 'beneficiarios', copias, motivo FROM b
)
SELECT tabela, SUM(copias)::BIGINT AS linhas, SUM(copias - 1)::BIGINT AS repetidas,
       COUNT(*) FILTER (motivo = 'conflitante') AS conflitantes, COUNT(*) FILTER (motivo = 'orfa') AS orfas,
       COUNT(*) FILTER (motivo = 'mantida') AS mantidas
FROM rows GROUP BY tabela
