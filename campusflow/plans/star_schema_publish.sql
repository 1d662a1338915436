-- Rows published per star-schema table (the calendar spans 2016-01-01 to 2026-12-31).
SELECT 'fato_matriculas' AS tabela, count(*) AS linhas FROM matriculas
UNION ALL SELECT 'dim_curso', count(*) FROM cursos
UNION ALL SELECT 'dim_unidade', count(*) FROM unidades
UNION ALL SELECT 'dim_tempo', (DATE '2026-12-31' - DATE '2016-01-01' + 1)::BIGINT
