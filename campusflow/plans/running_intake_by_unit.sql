-- Monthly new enrollments per campus id with running totals.
WITH counts AS (
  SELECT unidade_id, date_trunc('month', data_matricula)::DATE AS mes, count(*) AS novas FROM matriculas GROUP BY ALL)
SELECT *, (sum(novas) OVER (PARTITION BY unidade_id ORDER BY mes))::BIGINT AS acumulado FROM counts
