-- Rows written per cleaned table: cleaning keeps every row, and each payment appears once per matching project row.
SELECT 'municipios' AS tabela, count(*)::BIGINT AS linhas FROM municipios
UNION ALL
SELECT 'projetos', count(*)::BIGINT FROM projetos
UNION ALL
SELECT 'pagamentos', count(*)::BIGINT
FROM pagamentos g LEFT JOIN (SELECT id_projeto FROM projetos) p ON g.id_projeto = p.id_projeto
UNION ALL
SELECT 'beneficiarios', count(*)::BIGINT FROM beneficiarios
