-- check_unique: DuckDB statement over the warehouse prelude (warehouse.sql).
SELECT geocode, CAST(count(*) AS BIGINT) AS row_count FROM staging_population
WHERE geocode IS NOT NULL GROUP BY geocode HAVING count(*) > 1
