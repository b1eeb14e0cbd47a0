-- Every text of a category column with the standard spelling of its label.
WITH texts AS (
    SELECT 'municipios' AS tabela, 'uf' AS coluna, uf AS original FROM municipios
    UNION ALL SELECT 'projetos', 'programa', programa FROM projetos
    UNION ALL SELECT 'projetos', 'modalidade', modalidade FROM projetos
    UNION ALL SELECT 'projetos', 'tipologia', tipologia FROM projetos
    UNION ALL SELECT 'projetos', 'situacao', situacao FROM projetos
    UNION ALL SELECT 'pagamentos', 'etapa', etapa FROM pagamentos
    UNION ALL SELECT 'pagamentos', 'status_pagamento', status_pagamento FROM pagamentos
    UNION ALL SELECT 'beneficiarios', 'sexo', sexo FROM beneficiarios
), counted AS (
    SELECT tabela, coluna, original, COUNT(*) AS linhas,
           regexp_replace(strip_accents(lower(original)), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS rotulo
    FROM texts WHERE original IS NOT NULL GROUP BY ALL
), tested AS (
    SELECT * FROM (VALUES
        ('situacao', 'concluido', 'Concluído'), ('situacao', 'em execucao', 'Em execução'), ('situacao', 'contratado', 'Contratado'),
        ('situacao', 'cancelado', 'Cancelado'), ('situacao', 'em analise', 'Em análise'),
        ('modalidade', 'faixa 1', 'Faixa 1'), ('modalidade', 'faixa 2', 'Faixa 2'), ('modalidade', 'faixa 3', 'Faixa 3'),
        ('status_pagamento', 'pago', 'Pago'), ('sexo', 'f', 'F')) AS t(coluna, rotulo, testado)
)
SELECT tabela, c.coluna, original,
       COALESCE(testado, FIRST_VALUE(original) OVER (PARTITION BY tabela, c.coluna, c.rotulo ORDER BY linhas DESC, original)) AS padrao,
       linhas
FROM counted c LEFT JOIN tested t ON t.coluna = c.coluna AND t.rotulo = c.rotulo
