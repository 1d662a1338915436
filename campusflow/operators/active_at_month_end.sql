-- Enrollments active at each month end, as known at the snapshot.
WITH months AS (SELECT m::DATE AS mes FROM generate_series(DATE '2016-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) t(m)),
snap AS (SELECT mes, (mes + INTERVAL 1 MONTH + INTERVAL 1 DAY) AS limite FROM months),
rows AS (SELECT matricula_id, data_extracao, arquivo, linha, lower(regexp_replace(status_matricula, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) = 'ativo' AS ativo
         FROM matriculas_raw WHERE matricula_id IS NOT NULL),
state AS (
  SELECT s.mes, r.matricula_id, r.ativo,
         row_number() OVER (PARTITION BY s.mes, r.matricula_id ORDER BY r.data_extracao DESC, r.arquivo DESC, r.linha DESC) AS rn
  FROM snap s JOIN rows r ON r.data_extracao < s.limite)
SELECT m.mes, coalesce(count(*) FILTER (WHERE st.ativo), 0) AS ativos
FROM months m LEFT JOIN (SELECT * FROM state WHERE rn = 1) st ON st.mes = m.mes
GROUP BY m.mes
