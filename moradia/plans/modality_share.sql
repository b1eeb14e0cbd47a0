-- Contracted value and percent of the grand total per modality.
SELECT modalidade, coalesce(sum(valor_total), 0)::DECIMAL(28,2) AS valor_total,
           coalesce(CASE WHEN (SELECT sum(valor_total) FROM projetos) <> 0 THEN coalesce(sum(valor_total), 0)::DOUBLE * 100.0 / (SELECT sum(valor_total) FROM projetos)::DOUBLE END, 0.0) AS percentual
    FROM projetos
    WHERE modalidade IS NOT NULL
    GROUP BY modalidade
ORDER BY modalidade
