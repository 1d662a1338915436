-- First raw row per enrollment id in file order.
WITH first AS (
  SELECT * FROM matriculas_raw
  QUALIFY row_number() OVER (PARTITION BY matricula_id ORDER BY arquivo, linha) = 1)
SELECT * FROM first
