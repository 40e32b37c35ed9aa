-- The fork and prefix assignments whose starter repo exists.
SELECT * FROM assignments WHERE mode IN ('fork', 'prefix') AND origin_repo IN (SELECT repo FROM repos)
