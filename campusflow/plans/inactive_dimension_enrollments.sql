-- Active enrollments attached to an inactive course or campus.
SELECT m.matricula_id, m.curso_id, m.unidade_id, coalesce(NOT c.ativo, false) AS curso_inativo,
       coalesce(NOT u.ativo, false) AS unidade_inativa
FROM matriculas m JOIN cursos c ON m.curso_id = c.curso_id JOIN unidades u ON m.unidade_id = u.unidade_id
WHERE lower(rtrim(m.status_matricula)) = 'ativo' AND (c.ativo = false OR u.ativo = false)
