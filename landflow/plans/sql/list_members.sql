-- list_members: DuckDB statement over the warehouse prelude (warehouse.sql).
SELECT municipality FROM dim_municipality WHERE is_comparison_group ORDER BY municipality
