-- Income band by inclusive upper limits 2640 and 4400.
SELECT id_beneficiario, renda_mensal, CASE WHEN renda_mensal IS NULL THEN NULL WHEN renda_mensal <= 2640 THEN 'Faixa 1' WHEN renda_mensal <= 4400 THEN 'Faixa 2' ELSE 'Faixa 3' END AS faixa_calculada
FROM beneficiarios
