-- check_encoding: DuckDB statement over the warehouse prelude (warehouse.sql).
SELECT DISTINCT * FROM (
    SELECT 'export_scope' AS source, CAST(NULL AS INTEGER) AS geocode, municipality AS name, 'missing' AS problem
    FROM export_scope WHERE municipality NOT IN (SELECT municipality FROM staging_population WHERE municipality IS NOT NULL)
    UNION ALL
    SELECT 'staging_population', geocode, municipality, 'not_nfc' FROM staging_population
    WHERE municipality <> nfc_normalize(municipality)
    UNION ALL
    SELECT 'staging_coverage', geocode, municipality, 'not_nfc' FROM staging_coverage
    WHERE municipality <> nfc_normalize(municipality)
    UNION ALL
    SELECT 'staging_population', geocode, municipality, 'replacement_char' FROM staging_population
    WHERE contains(municipality, chr(65533))
    UNION ALL
    SELECT 'staging_coverage', geocode, municipality, 'replacement_char' FROM staging_coverage
    WHERE contains(municipality, chr(65533))
)
