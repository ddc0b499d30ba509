-- check_row_count: DuckDB statement over the warehouse prelude (warehouse.sql).
SELECT 'coverage_rows' AS "check", CAST(count(*) AS BIGINT) AS observed, CAST(77406 AS BIGINT) AS expected,
       count(*) = 77406 AS passed FROM coverage_sheet
UNION ALL
SELECT 'population_rows', CAST(count(*) AS BIGINT), CAST(645 AS BIGINT), count(*) = 645 FROM staging_population
