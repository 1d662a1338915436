-- Course dimension with an active label.
SELECT curso_id, nome_curso, modalidade, area_conhecimento, carga_horaria,
       CASE WHEN ativo THEN 'Ativo' ELSE 'Inativo' END AS status_curso
FROM cursos
