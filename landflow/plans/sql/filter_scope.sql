-- filter_scope: DuckDB statement over the warehouse prelude (warehouse.sql).
SELECT row_id, municipality FROM coverage_sheet
WHERE state = 'Campos do Norte' AND municipality IN (SELECT municipality FROM export_scope WHERE uf = 'CN')
