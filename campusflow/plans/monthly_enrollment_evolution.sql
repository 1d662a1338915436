-- New enrollments and revenue per year, month and delivery mode, 2016-2025.
SELECT year(m.data_matricula)::INT AS ano, month(m.data_matricula)::INT AS mes,
       monthname(m.data_matricula) AS nome_mes, c.modalidade,
       count(*) AS total_matriculas, sum(m.valor_mensalidade)::DECIMAL(20,2) AS receita_total
FROM matriculas m JOIN cursos c ON m.curso_id = c.curso_id
WHERE m.data_matricula BETWEEN DATE '2016-01-01' AND DATE '2025-12-31'
GROUP BY ALL
ORDER BY ano, mes, c.modalidade
