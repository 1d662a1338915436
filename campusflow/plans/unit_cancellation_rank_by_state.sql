-- Campuses ranked by cancellation rate within their state.
WITH agg AS (
  SELECT upper(regexp_replace(u.uf, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS uf, u.unidade_id, u.nome_unidade, count(*) AS matriculas,
         count(*) FILTER (WHERE lower(rtrim(m.status_matricula)) = 'cancelado') AS cancelados
  FROM matriculas m JOIN unidades u ON m.unidade_id = u.unidade_id GROUP BY ALL),
rated AS (SELECT *, ((20000 * cancelados + matriculas) // (2 * matriculas)) / 100 AS perc_cancelamento FROM agg)
SELECT *, rank() OVER (PARTITION BY uf ORDER BY perc_cancelamento DESC)::INT AS posicao FROM rated
