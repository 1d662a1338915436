-- Dense keys in creation order.
SELECT matricula_id, row_number() OVER (ORDER BY data_criacao, matricula_id) AS chave FROM matriculas
