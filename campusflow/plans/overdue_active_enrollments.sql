-- Active enrollments past their expected completion, per campus id.
SELECT unidade_id, count(*) AS atrasadas,
       avg((2026 - year(data_previsao_conclusao)) * 12 + 1 - month(data_previsao_conclusao)) AS meses_atraso_medio
FROM matriculas
WHERE lower(rtrim(status_matricula)) = 'ativo' AND data_previsao_conclusao < DATE '2026-01-01'
GROUP BY ALL
