-- Tax ids that are null or do not fit ddd.ddd.ddd-dd once surrounding white space is stripped.
SELECT id_beneficiario, cpf, coalesce(NOT regexp_full_match(cpf, '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*\p{Nd}{3}\.\p{Nd}{3}\.\p{Nd}{3}-\p{Nd}{2}[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*'), TRUE) AS flag_cpf_invalido
FROM beneficiarios
