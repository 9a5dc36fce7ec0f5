-- Every brewery has one cleaned row.
SELECT brewery_id FROM cleaned GROUP BY ALL HAVING count(*) > 1
