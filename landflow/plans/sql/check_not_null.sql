-- check_not_null: DuckDB statement over the warehouse prelude (warehouse.sql).
SELECT 'staging_population' AS table_name, column_name, CAST(null_count AS BIGINT) AS null_count, null_count = 0 AS passed
    FROM (UNPIVOT (SELECT count(*) FILTER (WHERE "state" IS NULL) AS "state", count(*) FILTER (WHERE "uf_code" IS NULL) AS "uf_code", count(*) FILTER (WHERE "municipality_code" IS NULL) AS "municipality_code", count(*) FILTER (WHERE "geocode" IS NULL) AS "geocode", count(*) FILTER (WHERE "municipality" IS NULL) AS "municipality", count(*) FILTER (WHERE "population" IS NULL) AS "population" FROM staging_population) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
UNION ALL
SELECT 'staging_coverage' AS table_name, column_name, CAST(null_count AS BIGINT) AS null_count, null_count = 0 AS passed
    FROM (UNPIVOT (SELECT count(*) FILTER (WHERE "geocode" IS NULL) AS "geocode", count(*) FILTER (WHERE "municipality" IS NULL) AS "municipality", count(*) FILTER (WHERE "state" IS NULL) AS "state", count(*) FILTER (WHERE "class_level_0" IS NULL) AS "class_level_0", count(*) FILTER (WHERE "year" IS NULL) AS "year", count(*) FILTER (WHERE "area_ha" IS NULL) AS "area_ha" FROM staging_coverage) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
UNION ALL
SELECT 'staging_transition' AS table_name, column_name, CAST(null_count AS BIGINT) AS null_count, null_count = 0 AS passed
    FROM (UNPIVOT (SELECT count(*) FILTER (WHERE "geocode" IS NULL) AS "geocode", count(*) FILTER (WHERE "municipality" IS NULL) AS "municipality", count(*) FILTER (WHERE "period" IS NULL) AS "period", count(*) FILTER (WHERE "class_from" IS NULL) AS "class_from", count(*) FILTER (WHERE "class_to" IS NULL) AS "class_to", count(*) FILTER (WHERE "area_ha" IS NULL) AS "area_ha" FROM staging_transition) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
UNION ALL
SELECT 'dim_municipality' AS table_name, column_name, CAST(null_count AS BIGINT) AS null_count, null_count = 0 AS passed
    FROM (UNPIVOT (SELECT count(*) FILTER (WHERE "geocode" IS NULL) AS "geocode", count(*) FILTER (WHERE "municipality" IS NULL) AS "municipality", count(*) FILTER (WHERE "state" IS NULL) AS "state", count(*) FILTER (WHERE "population" IS NULL) AS "population", count(*) FILTER (WHERE "is_comparison_group" IS NULL) AS "is_comparison_group" FROM dim_municipality) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
UNION ALL
SELECT 'dim_class' AS table_name, column_name, CAST(null_count AS BIGINT) AS null_count, null_count = 0 AS passed
    FROM (UNPIVOT (SELECT count(*) FILTER (WHERE "class_id" IS NULL) AS "class_id", count(*) FILTER (WHERE "class_level_0" IS NULL) AS "class_level_0", count(*) FILTER (WHERE "class_name_en" IS NULL) AS "class_name_en" FROM dim_class) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
UNION ALL
SELECT 'fact_coverage' AS table_name, column_name, CAST(null_count AS BIGINT) AS null_count, null_count = 0 AS passed
    FROM (UNPIVOT (SELECT count(*) FILTER (WHERE "geocode" IS NULL) AS "geocode", count(*) FILTER (WHERE "class_id" IS NULL) AS "class_id", count(*) FILTER (WHERE "year" IS NULL) AS "year", count(*) FILTER (WHERE "area_ha" IS NULL) AS "area_ha" FROM fact_coverage) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
UNION ALL
SELECT 'fact_transition' AS table_name, column_name, CAST(null_count AS BIGINT) AS null_count, null_count = 0 AS passed
    FROM (UNPIVOT (SELECT count(*) FILTER (WHERE "geocode" IS NULL) AS "geocode", count(*) FILTER (WHERE "class_id_from" IS NULL) AS "class_id_from", count(*) FILTER (WHERE "class_id_to" IS NULL) AS "class_id_to", count(*) FILTER (WHERE "period" IS NULL) AS "period", count(*) FILTER (WHERE "area_ha" IS NULL) AS "area_ha" FROM fact_transition) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
