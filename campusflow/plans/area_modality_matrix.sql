-- Enrollments per knowledge area, one column per delivery mode.
WITH rows AS (SELECT c.area_conhecimento, lower(regexp_replace(c.modalidade, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS mode
              FROM matriculas m JOIN cursos c ON m.curso_id = c.curso_id)
SELECT area_conhecimento,
       count(*) FILTER (WHERE mode = 'presencial') AS presencial,
       count(*) FILTER (WHERE mode = 'ead') AS ead,
       count(*) FILTER (WHERE mode = 'hibrido') AS hibrido,
       count(*) FILTER (WHERE mode IS NULL OR mode NOT IN ('presencial', 'ead', 'hibrido')) AS outras,
       count(*) AS total
FROM rows GROUP BY ALL
