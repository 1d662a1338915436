-- Rows written per dashboard table, each the row count of that dataset's query.
SELECT 'status_distribution' AS tabela, count(*) AS linhas FROM (
WITH panel AS (
  SELECT m.*, c.nome_curso, c.modalidade, c.area_conhecimento, u.nome_unidade, u.cidade, u.uf
  FROM matriculas m JOIN cursos c ON m.curso_id = c.curso_id JOIN unidades u ON m.unidade_id = u.unidade_id
),
keyed AS (SELECT upper(left(regexp_replace(status_matricula, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 1)) || lower(substr(regexp_replace(status_matricula, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 2)) AS status_matricula FROM panel),
counts AS (SELECT status_matricula, count(*) AS total FROM keyed GROUP BY ALL)
SELECT status_matricula, total,
       ((20000 * total + sum(total) OVER ()) // (2 * sum(total) OVER ())) / 100 AS percentual
FROM counts
) AS status_distribution_rows
UNION ALL
SELECT 'active_by_month_unit' AS tabela, count(*) AS linhas FROM (
WITH panel AS (
  SELECT m.*, c.nome_curso, c.modalidade, c.area_conhecimento, u.nome_unidade, u.cidade, u.uf
  FROM matriculas m JOIN cursos c ON m.curso_id = c.curso_id JOIN unidades u ON m.unidade_id = u.unidade_id
)
SELECT date_trunc('month', data_matricula)::DATE AS mes, nome_unidade, cidade, uf, count(*) AS ativos
FROM panel WHERE lower(regexp_replace(status_matricula, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) = 'ativo'
GROUP BY ALL
) AS active_by_month_unit_rows
UNION ALL
SELECT 'unit_completion_rates' AS tabela, count(*) AS linhas FROM (
WITH panel AS (
  SELECT m.*, c.nome_curso, c.modalidade, c.area_conhecimento, u.nome_unidade, u.cidade, u.uf
  FROM matriculas m JOIN cursos c ON m.curso_id = c.curso_id JOIN unidades u ON m.unidade_id = u.unidade_id
),
agg AS (
  SELECT nome_unidade, cidade, uf, count(*) AS total_matriculas,
         count(*) FILTER (WHERE lower(regexp_replace(status_matricula, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) = 'formado') AS formados,
         count(*) FILTER (WHERE lower(regexp_replace(status_matricula, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) = 'cancelado') AS cancelados
  FROM panel GROUP BY ALL)
SELECT *, ((20000 * formados + total_matriculas) // (2 * total_matriculas)) / 100 AS perc_conclusao,
       ((20000 * cancelados + total_matriculas) // (2 * total_matriculas)) / 100 AS perc_cancelamento
FROM agg
) AS unit_completion_rates_rows
UNION ALL
SELECT 'enrollment_trend_monthly' AS tabela, count(*) AS linhas FROM (
WITH panel AS (
  SELECT m.*, c.nome_curso, c.modalidade, c.area_conhecimento, u.nome_unidade, u.cidade, u.uf
  FROM matriculas m JOIN cursos c ON m.curso_id = c.curso_id JOIN unidades u ON m.unidade_id = u.unidade_id
)
SELECT date_trunc('month', data_matricula)::DATE AS mes, count(*) AS novas_matriculas FROM panel GROUP BY ALL
) AS enrollment_trend_monthly_rows
UNION ALL
SELECT 'enrollment_trend_yearly' AS tabela, count(*) AS linhas FROM (
WITH panel AS (
  SELECT m.*, c.nome_curso, c.modalidade, c.area_conhecimento, u.nome_unidade, u.cidade, u.uf
  FROM matriculas m JOIN cursos c ON m.curso_id = c.curso_id JOIN unidades u ON m.unidade_id = u.unidade_id
)
SELECT year(data_matricula)::INT AS ano, count(*) AS novas_matriculas FROM panel GROUP BY ALL
) AS enrollment_trend_yearly_rows
UNION ALL
SELECT 'modality_distribution' AS tabela, count(*) AS linhas FROM (
WITH panel AS (
  SELECT m.*, c.nome_curso, c.modalidade, c.area_conhecimento, u.nome_unidade, u.cidade, u.uf
  FROM matriculas m JOIN cursos c ON m.curso_id = c.curso_id JOIN unidades u ON m.unidade_id = u.unidade_id
),
counts AS (SELECT regexp_replace(modalidade, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS modalidade, count(*) AS total FROM panel GROUP BY ALL)
SELECT modalidade, total, ((20000 * total + sum(total) OVER ()) // (2 * sum(total) OVER ())) / 100 AS percentual
FROM counts
) AS modality_distribution_rows
UNION ALL
SELECT 'course_ranking' AS tabela, count(*) AS linhas FROM (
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
) AS course_ranking_rows
UNION ALL
SELECT 'region_heatmap_counts' AS tabela, count(*) AS linhas FROM (
WITH panel AS (
  SELECT m.*, c.nome_curso, c.modalidade, c.area_conhecimento, u.nome_unidade, u.cidade, u.uf
  FROM matriculas m JOIN cursos c ON m.curso_id = c.curso_id JOIN unidades u ON m.unidade_id = u.unidade_id
)
SELECT upper(regexp_replace(uf, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS uf, regexp_replace(cidade, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS cidade, count(*) AS matriculas FROM panel GROUP BY ALL
) AS region_heatmap_counts_rows
UNION ALL
SELECT 'star_summary' AS tabela, count(*) AS linhas FROM (
WITH days AS (SELECT d::DATE AS data FROM generate_series(DATE '2016-01-01', DATE '2026-12-31', INTERVAL 1 DAY) t(d)),
hol AS (SELECT DISTINCT data FROM feriados WHERE uf IS NULL AND tipo = 'nacional'),
cal AS (
  SELECT (year(data) * 10000 + month(data) * 100 + day(data))::INT AS data_id, data,
         year(data)::INT AS ano, CASE WHEN month(data) <= 6 THEN 1 ELSE 2 END AS semestre,
         quarter(data)::INT AS trimestre, month(data)::INT AS mes, monthname(data) AS nome_mes,
         (floor((dayofyear(data) + dayofweek(date_trunc('year', data)) + 1 - 2) / 7) + 1)::INT AS semana,
         (dayofweek(data) + 1)::INT AS dia_semana, dayname(data) AS nome_dia_semana,
         NOT (dayofweek(data) IN (0, 6) OR data IN (SELECT data FROM hol)) AS dia_util
  FROM days)
SELECT cal.ano, cal.semestre, c.modalidade, u.uf, count(*) AS matriculas,
       count(*) FILTER (WHERE lower(rtrim(m.status_matricula)) = 'ativo') AS ativos,
       count(*) FILTER (WHERE lower(rtrim(m.status_matricula)) = 'cancelado') AS cancelados,
       count(*) FILTER (WHERE lower(rtrim(m.status_matricula)) = 'formado') AS formados,
       sum(m.valor_mensalidade)::DECIMAL(20,2) AS receita
FROM matriculas m
JOIN cursos c ON m.curso_id = c.curso_id JOIN unidades u ON m.unidade_id = u.unidade_id
JOIN cal ON cal.data_id = year(m.data_matricula) * 10000 + month(m.data_matricula) * 100 + day(m.data_matricula)
GROUP BY ALL
) AS star_summary_rows
