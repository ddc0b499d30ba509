-- check_point_value: DuckDB statement over the warehouse prelude (warehouse.sql).
SELECT CAST(count(*) AS BIGINT) AS matched_rows, min(population) AS min_value, max(population) AS max_value,
       count(*) >= 1 AND coalesce(bool_and(population = 487213), false) AS passed
FROM staging_population WHERE geocode = 4100001
