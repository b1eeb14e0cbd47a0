-- Canonical band named by the lower-cased label, first matching substring wins.
SELECT id_beneficiario, faixa_renda, CASE WHEN contains(lower(faixa_renda), 'faixa 1') OR contains(lower(faixa_renda), 'até r$ 2.640') OR contains(lower(faixa_renda), 'ate r$ 2.640') THEN 'Faixa 1' WHEN contains(lower(faixa_renda), 'faixa 2') OR contains(lower(faixa_renda), '2.641') OR contains(lower(faixa_renda), '4.400') THEN 'Faixa 2' WHEN contains(lower(faixa_renda), 'faixa 3') OR contains(lower(faixa_renda), '4.401') THEN 'Faixa 3' END AS faixa_normalizada
FROM beneficiarios
