-- build_warehouse: DuckDB statement over the warehouse prelude (warehouse.sql).
SELECT table_name, CAST(row_count AS BIGINT) AS row_count FROM (
    SELECT 'staging_population' AS table_name, count(*) AS row_count FROM staging_population
    UNION ALL SELECT 'staging_coverage', count(*) FROM staging_coverage
    UNION ALL SELECT 'staging_transition', count(*) FROM staging_transition
    UNION ALL SELECT 'dim_municipality', count(*) FROM dim_municipality
    UNION ALL SELECT 'dim_class', count(*) FROM dim_class
    UNION ALL SELECT 'fact_coverage', count(*) FROM fact_coverage
    UNION ALL SELECT 'fact_transition', count(*) FROM fact_transition
)
