-- The operational tables flattened into the raw extract layout.
SELECT m.matricula_id, m.aluno_id, m.curso_id, m.unidade_id, c.nome_curso, c.modalidade, c.area_conhecimento,
       u.nome_unidade, u.cidade, u.uf, m.data_matricula, m.data_previsao_conclusao, m.data_conclusao,
       m.status_matricula, m.tipo_contrato, m.valor_mensalidade, m.motivo_cancelamento
FROM matriculas m JOIN cursos c ON m.curso_id = c.curso_id JOIN unidades u ON m.unidade_id = u.unidade_id
