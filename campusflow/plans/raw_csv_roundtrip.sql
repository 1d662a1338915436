-- The raw extract as read back from its CSV files: empty fields and null tokens become null.
SELECT matricula_id,
       aluno_id,
       curso_id,
       unidade_id,
       CASE WHEN nome_curso IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan') THEN NULL ELSE nome_curso END AS nome_curso,
       CASE WHEN modalidade IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan') THEN NULL ELSE modalidade END AS modalidade,
       CASE WHEN area_conhecimento IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan') THEN NULL ELSE area_conhecimento END AS area_conhecimento,
       CASE WHEN nome_unidade IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan') THEN NULL ELSE nome_unidade END AS nome_unidade,
       CASE WHEN cidade IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan') THEN NULL ELSE cidade END AS cidade,
       CASE WHEN uf IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan') THEN NULL ELSE uf END AS uf,
       CASE WHEN data_matricula IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan') THEN NULL ELSE data_matricula END AS data_matricula,
       CASE WHEN data_previsao_conclusao IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan') THEN NULL ELSE data_previsao_conclusao END AS data_previsao_conclusao,
       CASE WHEN data_conclusao IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan') THEN NULL ELSE data_conclusao END AS data_conclusao,
       CASE WHEN status_matricula IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan') THEN NULL ELSE status_matricula END AS status_matricula,
       CASE WHEN tipo_contrato IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan') THEN NULL ELSE tipo_contrato END AS tipo_contrato,
       CASE WHEN valor_mensalidade IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan') THEN NULL ELSE valor_mensalidade END AS valor_mensalidade,
       CASE WHEN motivo_cancelamento IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan') THEN NULL ELSE motivo_cancelamento END AS motivo_cancelamento,
       CASE WHEN arquivo IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan') THEN NULL ELSE arquivo END AS arquivo,
       linha,
       data_extracao
FROM matriculas_raw
