WITH housed AS (
    SELECT cpf, id_projeto FROM beneficiarios
    UNION ALL
    SELECT cpf, id_projeto FROM atendimentos_anteriores
), digits AS (
    SELECT regexp_replace(translate(cpf, '０１２３４５６７８９', '0123456789'), '[^0-9]', '', 'g') AS cpf, id_projeto
    FROM housed
    WHERE id_projeto IS NOT NULL
), pairs AS (
    SELECT cpf, id_projeto, COUNT(*) AS registros
    FROM digits
    WHERE length(cpf) = 11 AND cpf <> repeat(cpf[1], 11)
    GROUP BY cpf, id_projeto
)
SELECT cpf, id_projeto, COUNT(*) OVER (PARTITION BY cpf) AS projetos, registros
FROM pairs
QUALIFY projetos > 1
