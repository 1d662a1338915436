-- Rows loaded per operational table.
SELECT 'cursos' AS tabela, count(*) AS linhas FROM cursos
UNION ALL SELECT 'unidades', count(*) FROM unidades
UNION ALL SELECT 'matriculas', count(*) FROM matriculas
