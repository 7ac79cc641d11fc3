SELECT count(*) AS rides, count(DISTINCT hack_license) AS drivers FROM rides
