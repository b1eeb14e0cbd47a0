-- Declared band replaced by the income band; flag unless both are present and equal.
WITH b AS (
    SELECT id_beneficiario, renda_mensal, faixa_renda AS faixa_renda_original,
           CASE WHEN renda_mensal IS NULL THEN NULL WHEN renda_mensal <= 2640 THEN 'Faixa 1' WHEN renda_mensal <= 4400 THEN 'Faixa 2' ELSE 'Faixa 3' END AS derived, CASE WHEN contains(lower(faixa_renda), 'faixa 1') OR contains(lower(faixa_renda), 'até r$ 2.640') OR contains(lower(faixa_renda), 'ate r$ 2.640') THEN 'Faixa 1' WHEN contains(lower(faixa_renda), 'faixa 2') OR contains(lower(faixa_renda), '2.641') OR contains(lower(faixa_renda), '4.400') THEN 'Faixa 2' WHEN contains(lower(faixa_renda), 'faixa 3') OR contains(lower(faixa_renda), '4.401') THEN 'Faixa 3' END AS declared
    FROM beneficiarios
)
SELECT id_beneficiario, renda_mensal, faixa_renda_original, derived AS faixa_renda,
       coalesce(declared <> derived, TRUE) AS flag_faixa_renda_inconsistente
FROM b
