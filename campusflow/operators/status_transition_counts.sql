-- Status changes between consecutive extract appearances.
WITH lines AS (
  SELECT DISTINCT ON (arquivo, linha) matricula_id, data_extracao, arquivo, linha,
         lower(regexp_replace(status_matricula, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS s
  FROM matriculas_raw WHERE matricula_id IS NOT NULL),
seq AS (SELECT lag(s) OVER w AS status_de, s AS status_para, row_number() OVER w AS pos
        FROM lines WINDOW w AS (PARTITION BY matricula_id ORDER BY data_extracao, arquivo, linha))
SELECT status_de, status_para, count(*) AS transicoes FROM seq
WHERE pos > 1 AND status_de IS DISTINCT FROM status_para GROUP BY ALL
