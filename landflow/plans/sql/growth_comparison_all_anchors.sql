-- growth_comparison_all_anchors: DuckDB statement over the warehouse prelude (warehouse.sql).
, target_series AS (
    SELECT fc.geocode, fc.year, fc.area_ha,
           first_value(fc.area_ha) OVER (PARTITION BY fc.geocode ORDER BY fc.year) AS x0
    FROM fact_coverage fc JOIN dim_class dc ON dc.class_id = fc.class_id
    WHERE dc.class_name_en = '4.2. Built-up Area'
),
growth_all AS (
    SELECT t.geocode, d.municipality, t.year, t.area_ha,
           CASE WHEN (t.x0) = 0 OR (t.x0) IS NULL OR (t.area_ha - t.x0) IS NULL THEN NULL ELSE
        CAST(CAST(sign(t.area_ha - t.x0) * sign(t.x0)
                  * ((2000 * abs(CAST((t.area_ha - t.x0) * 1000000 AS HUGEINT)) + abs(CAST((t.x0) * 1000000 AS HUGEINT)))
                     // (2 * abs(CAST((t.x0) * 1000000 AS HUGEINT)))) AS DECIMAL(37, 0))
             * CAST(0.1 AS DECIMAL(2, 1)) AS DECIMAL(38, 1)) END AS growth_pct
    FROM target_series t LEFT JOIN dim_municipality d ON d.geocode = t.geocode
), peer_pairs AS (
    SELECT a.geocode, b.geocode AS peer_geocode,
           abs(CAST(a.population AS BIGINT) - CAST(b.population AS BIGINT)) AS population_gap
    FROM dim_municipality a JOIN dim_municipality b ON a.geocode <> b.geocode
),
peers_all AS (
    SELECT geocode,
           CAST(row_number() OVER (PARTITION BY geocode ORDER BY population_gap, peer_geocode) AS INTEGER) AS peer_rank,
           peer_geocode, population_gap
    FROM peer_pairs
    QUALIFY row_number() OVER (PARTITION BY geocode ORDER BY population_gap, peer_geocode) <= 5
),
peer_groups AS (
    SELECT geocode AS anchor_geocode, geocode AS member_geocode, 0 AS peer_rank FROM dim_municipality
    UNION ALL
    SELECT geocode, peer_geocode, peer_rank FROM peers_all
)
SELECT p.anchor_geocode, p.member_geocode, CAST(p.peer_rank AS INTEGER) AS peer_rank,
       g.year, g.area_ha, g.growth_pct
FROM peer_groups p JOIN growth_all g ON g.geocode = p.member_geocode
