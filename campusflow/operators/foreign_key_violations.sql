-- Enrollments whose course or campus id has no catalog row.
SELECT matricula_id, 'curso_id' AS coluna, curso_id AS valor FROM matriculas
WHERE curso_id IS NOT NULL AND curso_id NOT IN (SELECT curso_id FROM cursos WHERE curso_id IS NOT NULL)
UNION ALL
SELECT matricula_id, 'unidade_id', unidade_id FROM matriculas
WHERE unidade_id IS NOT NULL AND unidade_id NOT IN (SELECT unidade_id FROM unidades WHERE unidade_id IS NOT NULL)
