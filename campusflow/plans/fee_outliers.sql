-- Fees far from their course's median by the median absolute deviation.
WITH f AS (SELECT matricula_id, curso_id, valor_mensalidade, valor_mensalidade::DOUBLE AS v
           FROM matriculas WHERE valor_mensalidade > 0),
m AS (SELECT curso_id, median(v) AS med FROM f GROUP BY curso_id),
d AS (SELECT f.curso_id, median(abs(f.v - m.med)) AS mad FROM f JOIN m USING (curso_id) GROUP BY f.curso_id)
SELECT f.matricula_id, f.curso_id, f.valor_mensalidade, m.med AS mediana_curso,
       abs(f.v - m.med) / greatest(d.mad, 1.0) AS desvio
FROM f JOIN m USING (curso_id) JOIN d USING (curso_id)
WHERE abs(f.v - m.med) > 5 * greatest(d.mad, 1.0)
