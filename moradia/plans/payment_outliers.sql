-- Paid payments over five times as far from their group's median, in logarithms, as the median payment.
WITH paid AS (
    SELECT id_pagamento, id_projeto, etapa, valor_pago,
           COALESCE(id_projeto IN (SELECT id_projeto FROM projetos WHERE valor_total >= 10000000 AND id_projeto IS NOT NULL), FALSE) AS grande
    FROM pagamentos
    WHERE status_pagamento = 'Pago' AND valor_pago > 0
), compared AS (
    SELECT *, MEDIAN(valor_pago::DOUBLE) OVER (PARTITION BY etapa, grande) AS mediana FROM paid
), far AS (
    SELECT *, ABS(LN(valor_pago::DOUBLE) - LN(mediana)) AS distancia FROM compared
), usual AS (
    SELECT *, MEDIAN(distancia) OVER (PARTITION BY etapa, grande) AS normal FROM far
)
SELECT id_pagamento, id_projeto, etapa, grande, valor_pago, mediana, valor_pago::DOUBLE / mediana AS vezes
FROM usual
WHERE distancia > 5 * normal
