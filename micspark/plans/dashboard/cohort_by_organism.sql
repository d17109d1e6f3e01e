SELECT organism, count(*) AS records FROM default_cohort GROUP BY ALL
