-- Fee revenue of active enrollments per knowledge area and fee band.
SELECT c.area_conhecimento,
       CASE WHEN m.valor_mensalidade <= 0 THEN NULL
            WHEN m.valor_mensalidade <= 500 THEN 'Ate R$500'
            WHEN m.valor_mensalidade <= 1000 THEN 'R$501-1000'
            WHEN m.valor_mensalidade <= 2000 THEN 'R$1001-2000'
            WHEN m.valor_mensalidade <= 5000 THEN 'R$2001-5000'
            WHEN m.valor_mensalidade > 5000 THEN 'Acima R$5000' END AS faixa_mensalidade,
       count(*) AS matriculas, sum(m.valor_mensalidade)::DECIMAL(20,2) AS receita
FROM matriculas m JOIN cursos c ON m.curso_id = c.curso_id
WHERE lower(rtrim(m.status_matricula)) = 'ativo'
GROUP BY ALL
