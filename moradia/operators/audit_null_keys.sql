-- Nulls in each key column of each cleaned table.
SELECT tabela, coluna, quantidade::BIGINT AS quantidade FROM (
    SELECT 'municipios' AS tabela, 'nulos' AS regra, c.coluna, c.quantidade FROM (
        SELECT unnest([
            {'coluna': 'id_municipio', 'quantidade': count(*) FILTER (WHERE id_municipio IS NULL)},
            {'coluna': 'nome_municipio', 'quantidade': count(*) FILTER (WHERE nome_municipio IS NULL)},
            {'coluna': 'uf', 'quantidade': count(*) FILTER (WHERE uf IS NULL)}]) AS c
        FROM municipios)
    UNION ALL
    SELECT 'projetos', r.regra, r.coluna, r.quantidade FROM (
        SELECT unnest([
            {'regra': 'regra', 'coluna': 'flag_inconsistencia', 'quantidade': count(*) FILTER (WHERE flag_inconsistencia)},
            {'regra': 'regra', 'coluna': 'flag_inconsistencia_valor', 'quantidade': count(*) FILTER (WHERE flag_inconsistencia_valor = 'Valor Inconsistente')},
            {'regra': 'nulos', 'coluna': 'id_projeto', 'quantidade': count(*) FILTER (WHERE id_projeto IS NULL)},
            {'regra': 'nulos', 'coluna': 'id_municipio', 'quantidade': count(*) FILTER (WHERE id_municipio IS NULL)},
            {'regra': 'nulos', 'coluna': 'nome_projeto', 'quantidade': count(*) FILTER (WHERE nome_projeto IS NULL)},
            {'regra': 'nulos', 'coluna': 'situacao', 'quantidade': count(*) FILTER (WHERE situacao IS NULL)}]) AS r
        FROM (SELECT id_projeto, id_municipio, nome_projeto, programa, modalidade, tipologia, situacao,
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
          FROM projetos)))
    UNION ALL
    SELECT 'beneficiarios', r.regra, r.coluna, r.quantidade FROM (
        SELECT unnest([
            {'regra': 'regra', 'coluna': 'flag_cpf_invalido', 'quantidade': count(*) FILTER (WHERE coalesce(NOT regexp_full_match(cpf, '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*\p{Nd}{3}\.\p{Nd}{3}\.\p{Nd}{3}-\p{Nd}{2}[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*'), TRUE))},
            {'regra': 'regra', 'coluna': 'flag_faixa_renda_inconsistente', 'quantidade': count(*) FILTER (WHERE coalesce((CASE WHEN contains(lower(faixa_renda), 'faixa 1') OR contains(lower(faixa_renda), 'até r$ 2.640') OR contains(lower(faixa_renda), 'ate r$ 2.640') THEN 'Faixa 1' WHEN contains(lower(faixa_renda), 'faixa 2') OR contains(lower(faixa_renda), '2.641') OR contains(lower(faixa_renda), '4.400') THEN 'Faixa 2' WHEN contains(lower(faixa_renda), 'faixa 3') OR contains(lower(faixa_renda), '4.401') THEN 'Faixa 3' END) <> (CASE WHEN renda_mensal IS NULL THEN NULL WHEN renda_mensal <= 2640 THEN 'Faixa 1' WHEN renda_mensal <= 4400 THEN 'Faixa 2' ELSE 'Faixa 3' END), TRUE))},
            {'regra': 'nulos', 'coluna': 'id_beneficiario', 'quantidade': count(*) FILTER (WHERE id_beneficiario IS NULL)},
            {'regra': 'nulos', 'coluna': 'id_projeto', 'quantidade': count(*) FILTER (WHERE id_projeto IS NULL)},
            {'regra': 'nulos', 'coluna': 'cpf', 'quantidade': count(*) FILTER (WHERE cpf IS NULL)},
            {'regra': 'nulos', 'coluna': 'renda_mensal', 'quantidade': count(*) FILTER (WHERE renda_mensal IS NULL)}]) AS r
        FROM beneficiarios)
    UNION ALL
    SELECT 'pagamentos', r.regra, r.coluna, r.quantidade FROM (
        SELECT unnest([
            {'regra': 'regra', 'coluna': 'flag_data_invalida', 'quantidade': count(*) FILTER (WHERE flag_data_invalida = 'Data Inválida')},
            {'regra': 'nulos', 'coluna': 'id_pagamento', 'quantidade': count(*) FILTER (WHERE id_pagamento IS NULL)},
            {'regra': 'nulos', 'coluna': 'id_projeto', 'quantidade': count(*) FILTER (WHERE id_projeto IS NULL)},
            {'regra': 'nulos', 'coluna': 'dt_pagamento', 'quantidade': count(*) FILTER (WHERE dt_pagamento IS NULL)},
            {'regra': 'nulos', 'coluna': 'status_pagamento', 'quantidade': count(*) FILTER (WHERE status_pagamento IS NULL)}]) AS r
        FROM (SELECT g.id_pagamento, g.id_projeto, g.etapa, g.valor_pago, g.dt_pagamento, g.status_pagamento, s.dt_inicio,
           CASE WHEN g.dt_pagamento < s.dt_inicio THEN 'Data Inválida' ELSE 'Data Válida' END AS flag_data_invalida
    FROM (SELECT * REPLACE (CASE WHEN regexp_full_match(dt_pagamento, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(dt_pagamento, '%Y-%m-%d')::DATE END AS dt_pagamento) FROM pagamentos) g
    LEFT JOIN (SELECT id_projeto, CASE WHEN regexp_full_match(dt_inicio, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(dt_inicio, '%Y-%m-%d')::DATE END AS dt_inicio FROM projetos) s
        ON g.id_projeto = s.id_projeto))
) WHERE regra = 'nulos'
