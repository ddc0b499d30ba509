-- scan_flow_csv: DuckDB statement over the warehouse prelude (warehouse.sql).
SELECT file_path, class_from, class_to, area_ha FROM flow_parsed
