-- The newest load of each series, crop and month.
SELECT * FROM newest_loads
