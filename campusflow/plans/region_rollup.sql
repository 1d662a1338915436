-- Enrollments by state, city and campus with subtotals.
WITH rows AS (
  SELECT upper(regexp_replace(u.uf, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS uf, regexp_replace(u.cidade, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS cidade, u.nome_unidade,
         lower(rtrim(m.status_matricula)) = 'ativo' AS ativo
  FROM matriculas m JOIN unidades u ON m.unidade_id = u.unidade_id)
SELECT CASE grouping(uf, cidade, nome_unidade) WHEN 0 THEN 'unidade' WHEN 1 THEN 'cidade' WHEN 3 THEN 'uf' ELSE 'total' END AS nivel,
       uf, cidade, nome_unidade, count(*) AS matriculas, count(*) FILTER (WHERE ativo) AS ativos
FROM rows GROUP BY ROLLUP (uf, cidade, nome_unidade)
