-- Cleaned payments: each payment with every project row of its id, start date and early label.
SELECT g.id_pagamento, g.id_projeto, g.etapa, g.valor_pago, g.dt_pagamento, g.status_pagamento, s.dt_inicio,
           CASE WHEN g.dt_pagamento < s.dt_inicio THEN 'Data Inválida' ELSE 'Data Válida' END AS flag_data_invalida
    FROM (SELECT * REPLACE (CASE WHEN regexp_full_match(dt_pagamento, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(dt_pagamento, '%Y-%m-%d')::DATE END AS dt_pagamento) FROM pagamentos) g
    LEFT JOIN (SELECT id_projeto, CASE WHEN regexp_full_match(dt_inicio, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(dt_inicio, '%Y-%m-%d')::DATE END AS dt_inicio FROM projetos) s
        ON g.id_projeto = s.id_projeto
