-- Raw date texts as dates, malformed or impossible dates as null.
SELECT arquivo, linha, CASE WHEN regexp_matches(data_matricula, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(data_matricula AS DATE) END AS data_matricula,
       CASE WHEN regexp_matches(data_previsao_conclusao, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(data_previsao_conclusao AS DATE) END AS data_previsao_conclusao, CASE WHEN regexp_matches(data_conclusao, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(data_conclusao AS DATE) END AS data_conclusao
FROM matriculas_raw
