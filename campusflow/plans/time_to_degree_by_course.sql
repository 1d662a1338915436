-- Average months to degree per course.
SELECT m.curso_id, c.nome_curso, c.modalidade, count(*) AS formados,
       avg((m.data_conclusao - m.data_matricula) / 30.436875) AS media_meses
FROM matriculas m JOIN cursos c ON m.curso_id = c.curso_id
WHERE lower(rtrim(m.status_matricula)) = 'formado' AND m.data_conclusao >= m.data_matricula
GROUP BY ALL
