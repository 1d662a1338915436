-- Violations of the declared column rules, one row per rule.
SELECT * FROM (VALUES
 ('cursos', 'nome_curso', 'not_null', NULL, (SELECT count(*) FILTER (WHERE nome_curso IS NULL) FROM cursos)),
 ('cursos', 'modalidade', 'not_null', NULL, (SELECT count(*) FILTER (WHERE modalidade IS NULL) FROM cursos)),
 ('cursos', 'area_conhecimento', 'not_null', NULL, (SELECT count(*) FILTER (WHERE area_conhecimento IS NULL) FROM cursos)),
 ('cursos', 'ativo', 'not_null', NULL, (SELECT count(*) FILTER (WHERE ativo IS NULL) FROM cursos)),
 ('cursos', 'data_criacao', 'not_null', NULL, (SELECT count(*) FILTER (WHERE data_criacao IS NULL) FROM cursos)),
 ('cursos', 'nome_curso', 'max_length', 150, (SELECT count(*) FILTER (WHERE length(nome_curso) > 150) FROM cursos)),
 ('cursos', 'modalidade', 'max_length', 50, (SELECT count(*) FILTER (WHERE length(modalidade) > 50) FROM cursos)),
 ('cursos', 'area_conhecimento', 'max_length', 100, (SELECT count(*) FILTER (WHERE length(area_conhecimento) > 100) FROM cursos)),
 ('unidades', 'nome_unidade', 'not_null', NULL, (SELECT count(*) FILTER (WHERE nome_unidade IS NULL) FROM unidades)),
 ('unidades', 'cidade', 'not_null', NULL, (SELECT count(*) FILTER (WHERE cidade IS NULL) FROM unidades)),
 ('unidades', 'uf', 'not_null', NULL, (SELECT count(*) FILTER (WHERE uf IS NULL) FROM unidades)),
 ('unidades', 'ativo', 'not_null', NULL, (SELECT count(*) FILTER (WHERE ativo IS NULL) FROM unidades)),
 ('unidades', 'nome_unidade', 'max_length', 150, (SELECT count(*) FILTER (WHERE length(nome_unidade) > 150) FROM unidades)),
 ('unidades', 'cidade', 'max_length', 100, (SELECT count(*) FILTER (WHERE length(cidade) > 100) FROM unidades)),
 ('unidades', 'uf', 'max_length', 2, (SELECT count(*) FILTER (WHERE length(uf) > 2) FROM unidades)),
 ('matriculas', 'curso_id', 'not_null', NULL, (SELECT count(*) FILTER (WHERE curso_id IS NULL) FROM matriculas)),
 ('matriculas', 'unidade_id', 'not_null', NULL, (SELECT count(*) FILTER (WHERE unidade_id IS NULL) FROM matriculas)),
 ('matriculas', 'aluno_id', 'not_null', NULL, (SELECT count(*) FILTER (WHERE aluno_id IS NULL) FROM matriculas)),
 ('matriculas', 'data_matricula', 'not_null', NULL, (SELECT count(*) FILTER (WHERE data_matricula IS NULL) FROM matriculas)),
 ('matriculas', 'status_matricula', 'not_null', NULL, (SELECT count(*) FILTER (WHERE status_matricula IS NULL) FROM matriculas)),
 ('matriculas', 'data_criacao', 'not_null', NULL, (SELECT count(*) FILTER (WHERE data_criacao IS NULL) FROM matriculas)),
 ('matriculas', 'status_matricula', 'max_length', 50, (SELECT count(*) FILTER (WHERE length(status_matricula) > 50) FROM matriculas)),
 ('matriculas', 'tipo_contrato', 'max_length', 50, (SELECT count(*) FILTER (WHERE length(tipo_contrato) > 50) FROM matriculas)),
 ('matriculas', 'motivo_cancelamento', 'max_length', 200, (SELECT count(*) FILTER (WHERE length(motivo_cancelamento) > 200) FROM matriculas)),
 ('matriculas', 'valor_mensalidade', 'decimal_range', NULL, (SELECT count(*) FILTER (WHERE abs(valor_mensalidade) >= 100000000) FROM matriculas))
) t(tabela, coluna, regra, limite, violacoes)
