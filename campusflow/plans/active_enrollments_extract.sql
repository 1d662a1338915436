-- Active enrollments begun in 2025 with months active up to 2026-01-01.
SELECT m.matricula_id, m.aluno_id, c.nome_curso, c.modalidade, c.area_conhecimento,
       u.nome_unidade, u.cidade, u.uf, m.data_matricula, m.data_previsao_conclusao,
       m.status_matricula, m.tipo_contrato, m.valor_mensalidade,
       year(m.data_matricula)::INT AS ano_matricula, month(m.data_matricula)::INT AS mes_matricula,
       ((2026 - year(m.data_matricula)) * 12 + 1 - month(m.data_matricula))::INT AS meses_ativo
FROM matriculas m
JOIN cursos c ON m.curso_id = c.curso_id
JOIN unidades u ON m.unidade_id = u.unidade_id
WHERE lower(rtrim(m.status_matricula)) = 'ativo'
  AND m.data_matricula BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
ORDER BY m.data_matricula DESC, m.matricula_id
