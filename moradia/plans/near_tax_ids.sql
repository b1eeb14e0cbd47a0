-- Tax ids one typing slip apart: all pairs that share what is left without one digit, then tested.
WITH typed AS (
    SELECT cpf FROM beneficiarios
    UNION ALL
    SELECT cpf FROM atendimentos_anteriores
), digits AS (
    SELECT regexp_replace(translate(cpf, '０１２３４５６７８９', '0123456789'), '[^0-9]', '', 'g') AS id FROM typed
), ids AS (
    SELECT id, COUNT(*) AS n FROM digits
    WHERE length(id) IN (10, 11) AND id <> repeat(id[1], length(id))
    GROUP BY id
), wrong AS (
    SELECT a.id AS x, b.id AS y, 'trocado' AS erro
    FROM (SELECT id, k, id[:k - 1] || '_' || id[k + 1:] AS rest FROM ids, range(1, 12) r(k) WHERE length(id) = 11) a
    JOIN (SELECT id, k, id[:k - 1] || '_' || id[k + 1:] AS rest FROM ids, range(1, 12) r(k) WHERE length(id) = 11) b USING (k, rest)
    WHERE a.id < b.id
), swapped AS (
    SELECT a.id AS x, b.id AS y, 'invertido' AS erro
    FROM (SELECT DISTINCT id, id[:k - 1] || id[k + 1] || id[k] || id[k + 2:] AS other FROM ids, range(1, 11) r(k) WHERE length(id) = 11) a
    JOIN ids b ON b.id = other
    WHERE a.id < b.id
), missing AS (
    SELECT LEAST(a.id, b.id) AS x, GREATEST(a.id, b.id) AS y, 'faltante' AS erro
    FROM (SELECT DISTINCT id, id[:k - 1] || id[k + 1:] AS other FROM ids, range(1, 12) r(k) WHERE length(id) = 11) a
    JOIN ids b ON b.id = other
), pairs AS (
    SELECT * FROM wrong UNION ALL SELECT * FROM swapped UNION ALL SELECT * FROM missing
)
SELECT x AS cpf_a, y AS cpf_b, erro, a.n AS registros_a, b.n AS registros_b
FROM pairs JOIN ids a ON a.id = x JOIN ids b ON b.id = y
