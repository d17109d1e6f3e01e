SELECT organism, count(*) AS n FROM lab GROUP BY organism ORDER BY n DESC, organism
