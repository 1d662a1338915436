-- Outcome of each enrollment-year cohort per delivery mode.
WITH rows AS (
  SELECT year(m.data_matricula)::INT AS ano, regexp_replace(c.modalidade, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS modalidade, lower(regexp_replace(m.status_matricula, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS s
  FROM matriculas m JOIN cursos c ON m.curso_id = c.curso_id),
agg AS (
  SELECT ano, modalidade, count(*) AS total,
         count(*) FILTER (WHERE s = 'ativo') AS ativos, count(*) FILTER (WHERE s = 'cancelado') AS cancelados,
         count(*) FILTER (WHERE s = 'trancado') AS trancados, count(*) FILTER (WHERE s = 'formado') AS formados
  FROM rows GROUP BY ALL)
SELECT *, total - ativos - cancelados - trancados - formados AS outros,
       ((20000 * formados + total) // (2 * total)) / 100 AS perc_conclusao,
       ((20000 * cancelados + total) // (2 * total)) / 100 AS perc_cancelamento
FROM agg
