-- Day calendar 2016-2026 with national holidays as non-business days.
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
SELECT * FROM cal
