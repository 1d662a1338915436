-- Course names ranked by volume and by completion rate.
WITH panel AS (
  SELECT m.*, c.nome_curso, c.modalidade, c.area_conhecimento, u.nome_unidade, u.cidade, u.uf
  FROM matriculas m JOIN cursos c ON m.curso_id = c.curso_id JOIN unidades u ON m.unidade_id = u.unidade_id
),
agg AS (
  SELECT regexp_replace(nome_curso, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS nome_curso, count(*) AS total_matriculas,
         count(*) FILTER (WHERE lower(regexp_replace(status_matricula, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) = 'formado') AS formados
  FROM panel GROUP BY ALL),
rated AS (SELECT *, ((20000 * formados + total_matriculas) // (2 * total_matriculas)) / 100 AS taxa_conclusao FROM agg)
SELECT *, rank() OVER (ORDER BY total_matriculas DESC)::INT AS posicao_volume,
       rank() OVER (ORDER BY taxa_conclusao DESC)::INT AS posicao_conclusao
FROM rated
