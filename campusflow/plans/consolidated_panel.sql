-- Denormalized panel of enrollments whose course and campus exist.
SELECT m.matricula_id, m.aluno_id, c.nome_curso, c.modalidade, c.area_conhecimento,
       u.nome_unidade, u.cidade, u.uf, m.data_matricula,
       year(m.data_matricula)::INT AS ano_matricula, month(m.data_matricula)::INT AS mes_matricula,
       monthname(m.data_matricula) AS nome_mes_matricula,
       m.data_previsao_conclusao, m.data_conclusao, m.status_matricula, m.tipo_contrato,
       m.valor_mensalidade, m.motivo_cancelamento,
       ((year(coalesce(m.data_conclusao, DATE '2026-01-01')) - year(m.data_matricula)) * 12
         + month(coalesce(m.data_conclusao, DATE '2026-01-01')) - month(m.data_matricula))::INT AS duracao_meses
FROM matriculas m
JOIN cursos c ON m.curso_id = c.curso_id
JOIN unidades u ON m.unidade_id = u.unidade_id
