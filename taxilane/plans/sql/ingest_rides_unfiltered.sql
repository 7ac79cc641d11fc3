SELECT * FROM rides_all
