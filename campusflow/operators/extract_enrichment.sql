-- Derived columns of each deduplicated, cleaned raw enrollment.
WITH first AS (
  SELECT * FROM matriculas_raw
  QUALIFY row_number() OVER (PARTITION BY matricula_id ORDER BY arquivo, linha) = 1),
parsed AS (
  SELECT matricula_id, CASE WHEN regexp_matches(data_matricula, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(data_matricula AS DATE) END AS dm, CASE WHEN regexp_matches(data_conclusao, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(data_conclusao AS DATE) END AS dc,
         lower(regexp_replace(CASE WHEN status_matricula IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan') THEN NULL ELSE status_matricula END, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS s, coalesce(CASE WHEN regexp_matches(regexp_replace(valor_mensalidade, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(valor_mensalidade, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) ELSE 0.0 END, 0.0) AS fee
  FROM first),
derived AS (
  SELECT *, round(CASE WHEN coalesce(dc, DATE '2026-01-01') - dm < 0 THEN 0 ELSE coalesce(dc, DATE '2026-01-01') - dm END / 30.436875, 1) AS dur FROM parsed)
SELECT matricula_id, year(dm)::INT AS ano_matricula, month(dm)::INT AS mes_matricula, monthname(dm) AS nome_mes,
       CASE WHEN month(dm) <= 6 THEN 1 ELSE 2 END AS semestre, dur AS duracao_meses,
       CASE WHEN s = 'ativo' THEN 1 ELSE 0 END AS flag_ativo,
       CASE WHEN s = 'cancelado' THEN 1 ELSE 0 END AS flag_cancelado,
       CASE WHEN s = 'formado' THEN 1 ELSE 0 END AS flag_formado,
       CASE WHEN s = 'trancado' THEN 1 ELSE 0 END AS flag_trancado,
       CASE WHEN fee <= 0 THEN NULL WHEN fee <= 500 THEN 'Ate R$500' WHEN fee <= 1000 THEN 'R$501-1000'
            WHEN fee <= 2000 THEN 'R$1001-2000' WHEN fee <= 5000 THEN 'R$2001-5000' WHEN fee > 5000 THEN 'Acima R$5000' END AS faixa_mensalidade,
       CASE WHEN dur <= 0 THEN NULL WHEN dur <= 6 THEN '0-6 meses' WHEN dur <= 12 THEN '7-12 meses'
            WHEN dur <= 24 THEN '13-24 meses' WHEN dur <= 48 THEN '25-48 meses' WHEN dur > 48 THEN 'Mais de 48 meses' END AS faixa_permanencia
FROM derived
