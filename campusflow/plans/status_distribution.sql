-- Enrollments and share per status key over the consolidated panel.
WITH panel AS (
  SELECT m.*, c.nome_curso, c.modalidade, c.area_conhecimento, u.nome_unidade, u.cidade, u.uf
  FROM matriculas m JOIN cursos c ON m.curso_id = c.curso_id JOIN unidades u ON m.unidade_id = u.unidade_id
),
keyed AS (SELECT upper(left(regexp_replace(status_matricula, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 1)) || lower(substr(regexp_replace(status_matricula, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 2)) AS status_matricula FROM panel),
counts AS (SELECT status_matricula, count(*) AS total FROM keyed GROUP BY ALL)
SELECT status_matricula, total,
       ((20000 * total + sum(total) OVER ()) // (2 * sum(total) OVER ())) / 100 AS percentual
FROM counts
