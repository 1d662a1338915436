-- Validity intervals of runs of equal statuses per enrollment.
WITH lines AS (
  SELECT DISTINCT ON (arquivo, linha) matricula_id, data_extracao, arquivo, linha,
         upper(left(regexp_replace(status_matricula, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 1)) || lower(substr(regexp_replace(status_matricula, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 2)) AS st
  FROM matriculas_raw WHERE matricula_id IS NOT NULL AND status_matricula IS NOT NULL),
flagged AS (SELECT *, lag(st) OVER (PARTITION BY matricula_id ORDER BY data_extracao, arquivo, linha) AS prev FROM lines),
starts AS (SELECT * FROM flagged WHERE prev IS NULL OR prev <> st)
SELECT matricula_id, st AS status_matricula, data_extracao AS valido_de,
       lead(data_extracao) OVER (PARTITION BY matricula_id ORDER BY data_extracao, arquivo, linha) AS valido_ate
FROM starts
