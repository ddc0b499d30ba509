-- resolve_scope_geocodes: DuckDB statement over the warehouse prelude (warehouse.sql).
SELECT slug, geocode FROM resolved_slugs
