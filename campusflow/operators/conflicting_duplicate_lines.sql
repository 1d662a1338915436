-- Enrollments on several lines of one extract file and their distinct versions.
WITH lines AS (
  SELECT DISTINCT arquivo, matricula_id, linha,
         row(matricula_id, aluno_id, curso_id, unidade_id, nome_curso, modalidade, area_conhecimento,
             nome_unidade, cidade, uf, data_matricula, data_previsao_conclusao, data_conclusao,
             status_matricula, tipo_contrato, valor_mensalidade, motivo_cancelamento) AS versao
  FROM matriculas_raw WHERE matricula_id IS NOT NULL)
SELECT arquivo, matricula_id, count(*) AS linhas, count(DISTINCT versao) AS versoes, min(linha) AS primeira_linha
FROM lines GROUP BY ALL HAVING count(*) >= 2
