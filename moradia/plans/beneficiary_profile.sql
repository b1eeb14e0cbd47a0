-- Beneficiaries, percent women, percent in band-1 projects and mean income per programme.
WITH g AS (
    SELECT p.programa, count(b.id_beneficiario) AS total_beneficiario, count(*) AS n,
           count(*) FILTER (WHERE b.sexo = 'F') AS fem,
           count(*) FILTER (WHERE p.modalidade = 'Faixa 1') AS benf,
           sum(b.renda_mensal) AS renda_sum, count(b.renda_mensal) AS renda_n
    FROM beneficiarios b JOIN projetos p ON b.id_projeto = p.id_projeto
    GROUP BY p.programa
)
SELECT programa, total_beneficiario::BIGINT AS total_beneficiario,
       CASE WHEN n <> 0 THEN (sign(fem) * sign(n) * ((abs(fem)::HUGEINT * 20000 + abs(n)::HUGEINT) // (2 * abs(n)::HUGEINT)))::DOUBLE / 100 END AS percent_fem,
       CASE WHEN n <> 0 THEN (sign(benf) * sign(n) * ((abs(benf)::HUGEINT * 20000 + abs(n)::HUGEINT) // (2 * abs(n)::HUGEINT)))::DOUBLE / 100 END AS percent_benf,
       CASE WHEN renda_n <> 0 THEN renda_sum::DOUBLE * 1.0 / renda_n::DOUBLE END AS renda_media
FROM g
