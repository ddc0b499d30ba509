-- check_total_between: DuckDB statement over the warehouse prelude (warehouse.sql).
SELECT observed, coalesce(observed > 42669 AND observed < 43531, false) AS passed FROM (
    SELECT CAST(sum(area_ha) AS DECIMAL(30, 6)) AS observed FROM fact_transition
    WHERE geocode = 4100001 AND period = '2015-2025'
)
