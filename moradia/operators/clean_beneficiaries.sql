-- Cleaned beneficiaries: tax-id flag, income band, raw label kept, mismatch flag.
WITH b AS (
    SELECT *, CASE WHEN renda_mensal IS NULL THEN NULL WHEN renda_mensal <= 2640 THEN 'Faixa 1' WHEN renda_mensal <= 4400 THEN 'Faixa 2' ELSE 'Faixa 3' END AS derived, CASE WHEN contains(lower(faixa_renda), 'faixa 1') OR contains(lower(faixa_renda), 'até r$ 2.640') OR contains(lower(faixa_renda), 'ate r$ 2.640') THEN 'Faixa 1' WHEN contains(lower(faixa_renda), 'faixa 2') OR contains(lower(faixa_renda), '2.641') OR contains(lower(faixa_renda), '4.400') THEN 'Faixa 2' WHEN contains(lower(faixa_renda), 'faixa 3') OR contains(lower(faixa_renda), '4.401') THEN 'Faixa 3' END AS declared FROM beneficiarios
)
SELECT id_beneficiario, id_projeto, cpf, sexo, renda_mensal, derived AS faixa_renda,
       coalesce(NOT regexp_full_match(cpf, '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*\p{Nd}{3}\.\p{Nd}{3}\.\p{Nd}{3}-\p{Nd}{2}[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*'), TRUE) AS flag_cpf_invalido,
       coalesce(declared <> derived, TRUE) AS flag_faixa_renda_inconsistente,
       faixa_renda AS faixa_renda_original
FROM b
