-- check_distinct_count: DuckDB statement over the warehouse prelude (warehouse.sql).
SELECT observed, expected, observed = expected AS passed FROM (
    SELECT CAST(count(DISTINCT geocode) AS BIGINT) AS observed,
           (SELECT CAST(count(DISTINCT geocode) AS BIGINT) FROM dim_municipality) AS expected
    FROM staging_coverage
)
