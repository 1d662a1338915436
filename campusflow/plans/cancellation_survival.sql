-- Kaplan-Meier retention per enrollment-year cohort over 0..120 calendar months.
WITH obs AS (
  SELECT year(data_matricula)::INT AS ano_coorte,
         greatest(CASE WHEN lower(rtrim(status_matricula)) = 'cancelado'
                             THEN (year(data_cancelamento) - year(data_matricula)) * 12 + month(data_cancelamento) - month(data_matricula)
                             ELSE (year(coalesce(data_conclusao, DATE '2026-01-01')) - year(data_matricula)) * 12
                                  + month(coalesce(data_conclusao, DATE '2026-01-01')) - month(data_matricula) END, 0) AS t,
         CASE WHEN lower(rtrim(status_matricula)) = 'cancelado' THEN 1 ELSE 0 END AS evento
  FROM matriculas
  WHERE data_matricula IS NOT NULL
    AND NOT (lower(rtrim(status_matricula)) = 'cancelado' AND data_cancelamento IS NULL)),
grid AS (SELECT ano_coorte, unnest(range(0, 121))::INT AS mes FROM (SELECT DISTINCT ano_coorte FROM obs)),
per_month AS (SELECT ano_coorte, least(t, 120) AS mes, sum(CASE WHEN t <= 120 THEN evento ELSE 0 END) AS cancelamentos, count(*) AS saidas FROM obs GROUP BY ALL),
full_grid AS (
  SELECT g.ano_coorte, g.mes, coalesce(p.cancelamentos, 0)::BIGINT AS cancelamentos, coalesce(p.saidas, 0) AS saidas
  FROM grid g LEFT JOIN per_month p USING (ano_coorte, mes)),
risk AS (
  SELECT *, sum(saidas) OVER (PARTITION BY ano_coorte ORDER BY mes DESC) AS em_risco FROM full_grid),
haz AS (SELECT *, CASE WHEN em_risco > 0 THEN cancelamentos / em_risco ELSE 0.0 END AS h FROM risk)
SELECT ano_coorte, mes, em_risco::BIGINT AS em_risco, cancelamentos,
       CASE WHEN max(CASE WHEN h >= 1.0 THEN 1 ELSE 0 END) OVER w = 1 THEN 0.0
            ELSE exp(sum(CASE WHEN h < 1.0 THEN ln(1 - h) END) OVER w) END AS retencao
FROM haz
WINDOW w AS (PARTITION BY ano_coorte ORDER BY mes ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
