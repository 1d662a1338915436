-- Per-campus indicators of the 2024 enrollment cohort.
SELECT u.nome_unidade, u.cidade, u.uf,
       count(*) AS total_matriculas,
       count(*) FILTER (WHERE lower(rtrim(m.status_matricula)) = 'ativo') AS ativos,
       count(*) FILTER (WHERE lower(rtrim(m.status_matricula)) = 'cancelado') AS cancelados,
       count(*) FILTER (WHERE lower(rtrim(m.status_matricula)) = 'trancado') AS trancados,
       count(*) FILTER (WHERE lower(rtrim(m.status_matricula)) = 'formado') AS formados,
       ((20000 * count(*) FILTER (WHERE lower(rtrim(m.status_matricula)) = 'formado') + count(*)) // (2 * count(*))) / 100 AS perc_conclusao,
       ((20000 * count(*) FILTER (WHERE lower(rtrim(m.status_matricula)) = 'cancelado') + count(*)) // (2 * count(*))) / 100 AS perc_cancelamento,
       sum(m.valor_mensalidade)::DECIMAL(20,2) AS receita_mensal
FROM matriculas m JOIN unidades u ON m.unidade_id = u.unidade_id
WHERE m.data_matricula BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
GROUP BY u.nome_unidade, u.cidade, u.uf
ORDER BY total_matriculas DESC, u.nome_unidade, u.cidade, u.uf
