-- Known students with two or more enrollments.
SELECT aluno_id, count(*) AS matriculas, count(DISTINCT curso_id) AS cursos_distintos,
       min(data_matricula) AS primeira_matricula, max(data_matricula) AS ultima_matricula,
       count(*) FILTER (WHERE lower(rtrim(status_matricula)) = 'formado') AS formados
FROM matriculas WHERE aluno_id <> 0
GROUP BY ALL HAVING count(*) >= 2
