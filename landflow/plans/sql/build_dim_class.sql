-- build_dim_class: DuckDB statement over the warehouse prelude (warehouse.sql).
SELECT * FROM dim_class
