-- Beneficiary rows, invalid tax ids and band mismatches per programme.
SELECT p.programa, count(*)::BIGINT AS beneficiarios,
       count(*) FILTER (WHERE coalesce(NOT regexp_full_match(b.cpf, '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*\p{Nd}{3}\.\p{Nd}{3}\.\p{Nd}{3}-\p{Nd}{2}[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*'), TRUE))::BIGINT AS cpf_invalidos,
       count(*) FILTER (WHERE coalesce((CASE WHEN contains(lower(b.faixa_renda), 'faixa 1') OR contains(lower(b.faixa_renda), 'até r$ 2.640') OR contains(lower(b.faixa_renda), 'ate r$ 2.640') THEN 'Faixa 1' WHEN contains(lower(b.faixa_renda), 'faixa 2') OR contains(lower(b.faixa_renda), '2.641') OR contains(lower(b.faixa_renda), '4.400') THEN 'Faixa 2' WHEN contains(lower(b.faixa_renda), 'faixa 3') OR contains(lower(b.faixa_renda), '4.401') THEN 'Faixa 3' END) <> (CASE WHEN b.renda_mensal IS NULL THEN NULL WHEN b.renda_mensal <= 2640 THEN 'Faixa 1' WHEN b.renda_mensal <= 4400 THEN 'Faixa 2' ELSE 'Faixa 3' END), TRUE))::BIGINT AS faixas_inconsistentes
FROM beneficiarios b JOIN projetos p ON b.id_projeto = p.id_projeto
GROUP BY p.programa
