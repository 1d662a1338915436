-- Star-schema fact rows.
SELECT matricula_id, aluno_id, curso_id, unidade_id,
       (year(data_matricula) * 10000 + month(data_matricula) * 100 + day(data_matricula))::INT AS data_id,
       status_matricula, tipo_contrato, valor_mensalidade,
       ((year(coalesce(data_conclusao, DATE '2026-01-01')) - year(data_matricula)) * 12
         + month(coalesce(data_conclusao, DATE '2026-01-01')) - month(data_matricula))::INT AS duracao_meses,
       CASE WHEN lower(rtrim(status_matricula)) = 'ativo' THEN 1 ELSE 0 END AS flag_ativo,
       CASE WHEN lower(rtrim(status_matricula)) = 'cancelado' THEN 1 ELSE 0 END AS flag_cancelado,
       CASE WHEN lower(rtrim(status_matricula)) = 'formado' THEN 1 ELSE 0 END AS flag_formado
FROM matriculas
