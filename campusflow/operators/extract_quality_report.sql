-- The seven quality counts of the processed extract.
WITH first AS (
  SELECT * FROM matriculas_raw
  QUALIFY row_number() OVER (PARTITION BY matricula_id ORDER BY arquivo, linha) = 1),
p AS (
  SELECT matricula_id, CASE WHEN regexp_matches(data_matricula, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(data_matricula AS DATE) END AS dm, CASE WHEN regexp_matches(data_conclusao, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(data_conclusao AS DATE) END AS dc,
         CASE WHEN status_matricula IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan') THEN NULL ELSE status_matricula END AS st, CASE WHEN nome_curso IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan') THEN NULL ELSE nome_curso END AS nc, CASE WHEN nome_unidade IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan') THEN NULL ELSE nome_unidade END AS nu, CASE WHEN regexp_matches(regexp_replace(valor_mensalidade, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(valor_mensalidade, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) ELSE 0.0 END AS fee
  FROM first)
SELECT * FROM (VALUES
  ('null', 'matricula_id', (SELECT count(*) FILTER (WHERE matricula_id IS NULL) FROM p)),
  ('null', 'data_matricula', (SELECT count(*) FILTER (WHERE dm IS NULL) FROM p)),
  ('null', 'status_matricula', (SELECT count(*) FILTER (WHERE st IS NULL) FROM p)),
  ('null', 'nome_curso', (SELECT count(*) FILTER (WHERE nc IS NULL) FROM p)),
  ('null', 'nome_unidade', (SELECT count(*) FILTER (WHERE nu IS NULL) FROM p)),
  ('inverted_dates', 'data_conclusao', (SELECT count(*) FILTER (WHERE dc < dm) FROM p)),
  ('negative_fee', 'valor_mensalidade', (SELECT count(*) FILTER (WHERE fee < 0) FROM p))
) t(rule, column_name, violations)
