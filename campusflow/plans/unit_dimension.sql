-- Campus dimension with an active label.
SELECT unidade_id, nome_unidade, cidade, uf,
       CASE WHEN ativo THEN 'Ativa' ELSE 'Inativa' END AS status_unidade
FROM unidades
