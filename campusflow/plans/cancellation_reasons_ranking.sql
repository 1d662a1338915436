-- Cancellation reasons ranked by frequency.
WITH keyed AS (
  SELECT coalesce(nullif(regexp_replace(motivo_cancelamento, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), 'Nao informado') AS motivo
  FROM matriculas WHERE lower(rtrim(status_matricula)) = 'cancelado'),
counts AS (SELECT motivo, count(*) AS cancelamentos FROM keyed GROUP BY ALL)
SELECT motivo, cancelamentos,
       ((20000 * cancelamentos + sum(cancelamentos) OVER ()) // (2 * sum(cancelamentos) OVER ())) / 100 AS percentual,
       rank() OVER (ORDER BY cancelamentos DESC)::INT AS posicao
FROM counts
