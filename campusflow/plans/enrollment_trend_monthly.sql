-- New enrollments per calendar month.
WITH panel AS (
  SELECT m.*, c.nome_curso, c.modalidade, c.area_conhecimento, u.nome_unidade, u.cidade, u.uf
  FROM matriculas m JOIN cursos c ON m.curso_id = c.curso_id JOIN unidades u ON m.unidade_id = u.unidade_id
)
SELECT date_trunc('month', data_matricula)::DATE AS mes, count(*) AS novas_matriculas FROM panel GROUP BY ALL
