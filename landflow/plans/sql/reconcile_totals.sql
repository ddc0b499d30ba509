-- reconcile_totals: DuckDB statement over the warehouse prelude (warehouse.sql).
, flows AS (
    SELECT geocode, period, CAST(sum(area_ha) AS DECIMAL(30, 6)) AS flow_total_ha,
           TRY_CAST(substr(period, 1, 4) AS INTEGER) AS year
    FROM fact_transition GROUP BY geocode, period
),
areas AS (
    SELECT geocode, year, CAST(sum(area_ha) AS DECIMAL(30, 6)) AS expected_ha FROM fact_coverage GROUP BY geocode, year
)
SELECT f.geocode, f.period, f.flow_total_ha, a.expected_ha,
       CAST(f.flow_total_ha - a.expected_ha AS DECIMAL(31, 6)) AS diff_ha,
       coalesce(abs(f.flow_total_ha - a.expected_ha) <= 0.01 * a.expected_ha, false) AS within
FROM flows f LEFT JOIN areas a ON a.geocode = f.geocode AND a.year = f.year
