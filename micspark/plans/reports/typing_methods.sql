SELECT laboratory_typing_method, CAST(sum(records) AS BIGINT) AS n, count(*) AS organisms_covered
FROM (SELECT laboratory_typing_method, organism, count(laboratory_typing_method) AS records FROM lab GROUP BY ALL)
WHERE records > 0
GROUP BY ALL
ORDER BY n DESC, laboratory_typing_method
