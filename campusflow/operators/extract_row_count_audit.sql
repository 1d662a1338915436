-- Rows loaded, duplicates removed and rows exported by the file job.
WITH c AS (SELECT count(*) AS rows_loaded,
                  count(DISTINCT matricula_id) + max(CASE WHEN matricula_id IS NULL THEN 1 ELSE 0 END) AS rows_exported
           FROM matriculas_raw)
SELECT rows_loaded, rows_loaded - rows_exported AS duplicates_removed, rows_exported FROM c
