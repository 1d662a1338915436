SELECT c.unidade_id,
       CASE WHEN f.dias <= 30 THEN '1-30' WHEN f.dias <= 60 THEN '31-60' WHEN f.dias <= 90 THEN '61-90' ELSE '91+' END AS faixa_atraso,
       count(*) AS faturas, CAST(sum(f.valor) AS DECIMAL(20, 2)) AS saldo
FROM (SELECT matricula_id, valor, date_diff('day', data_vencimento, DATE '2026-01-01') AS dias FROM faturas
      WHERE data_vencimento < DATE '2026-01-01' AND (data_pagamento IS NULL OR data_pagamento >= DATE '2026-01-01')) f
LEFT JOIN (SELECT matricula_id, min(unidade_id) AS unidade_id FROM matriculas GROUP BY matricula_id) c USING (matricula_id)
GROUP BY ALL
