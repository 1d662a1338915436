-- Enrollments per state and city.
WITH panel AS (
  SELECT m.*, c.nome_curso, c.modalidade, c.area_conhecimento, u.nome_unidade, u.cidade, u.uf
  FROM matriculas m JOIN cursos c ON m.curso_id = c.curso_id JOIN unidades u ON m.unidade_id = u.unidade_id
)
SELECT upper(regexp_replace(uf, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS uf, regexp_replace(cidade, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS cidade, count(*) AS matriculas FROM panel GROUP BY ALL
