-- path_columns: DuckDB statement over the warehouse prelude (warehouse.sql).
SELECT file_path, slug, period, municipality, uf FROM scoped_files
