-- Every different payment once.
SELECT DISTINCT * FROM pagamentos
