-- Three most enrolled courses per knowledge area, ties included.
WITH counts AS (
  SELECT c.area_conhecimento, c.curso_id, c.nome_curso, count(*) AS matriculas
  FROM matriculas m JOIN cursos c ON m.curso_id = c.curso_id GROUP BY ALL),
ranked AS (SELECT *, rank() OVER (PARTITION BY area_conhecimento ORDER BY matriculas DESC)::INT AS posicao FROM counts)
SELECT * FROM ranked WHERE posicao <= 3
