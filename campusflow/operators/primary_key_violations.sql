-- Repeated or null key values of the four keyed tables.
SELECT 'cursos' AS tabela, curso_id AS valor_chave, count(*) AS ocorrencias FROM cursos GROUP BY curso_id HAVING count(*) > 1 OR curso_id IS NULL
UNION ALL
SELECT 'unidades', unidade_id, count(*) FROM unidades GROUP BY unidade_id HAVING count(*) > 1 OR unidade_id IS NULL
UNION ALL
SELECT 'matriculas', matricula_id, count(*) FROM matriculas GROUP BY matricula_id HAVING count(*) > 1 OR matricula_id IS NULL
UNION ALL
SELECT 'matriculas_raw', matricula_id, count(*) FROM matriculas_raw GROUP BY matricula_id HAVING count(*) > 1 OR matricula_id IS NULL
