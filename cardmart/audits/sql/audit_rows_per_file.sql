SELECT source_file, count(*) AS n FROM dw_transactions GROUP BY ALL
