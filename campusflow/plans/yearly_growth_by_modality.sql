-- New enrollments per mode and year with year-over-year growth.
WITH counts AS (
  SELECT regexp_replace(c.modalidade, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS modalidade, year(m.data_matricula)::INT AS ano, count(*) AS matriculas
  FROM matriculas m JOIN cursos c ON m.curso_id = c.curso_id GROUP BY ALL)
SELECT a.modalidade, a.ano, a.matriculas, p.matriculas AS ano_anterior,
       sign(a.matriculas - p.matriculas) * ((20000 * abs(a.matriculas - p.matriculas) + p.matriculas) // (2 * p.matriculas)) / 100 AS crescimento_pct
FROM counts a LEFT JOIN counts p ON a.modalidade = p.modalidade AND a.ano = p.ano + 1
