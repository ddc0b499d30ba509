-- The seven warehouse tables derived from the raw tables, as DuckDB common table
-- expressions. Each analysis query in this folder is appended to this prelude.
population_numeric AS (
    SELECT *,
           TRY_CAST(uf_code AS DECIMAL(38, 6)) AS uf_n,
           TRY_CAST(mun_code AS DECIMAL(38, 6)) AS mun_n,
           TRY_CAST(population AS DECIMAL(38, 6)) AS pop_n
    FROM population_sheet
),
staging_population AS (
    SELECT uf AS state,
           CAST(trunc(uf_n) AS INTEGER) AS uf_code,
           CAST(trunc(mun_n) AS INTEGER) AS municipality_code,
           CAST(trunc(uf_n) * 100000 + trunc(mun_n) AS INTEGER) AS geocode,
           name AS municipality,
           CAST(trunc(pop_n) AS INTEGER) AS population
    FROM population_numeric
    WHERE row_no >= 3 AND uf_n IS NOT NULL AND mun_n IS NOT NULL AND pop_n IS NOT NULL
),
municipalities AS (
    SELECT DISTINCT ON (geocode) geocode, municipality, state, population
    FROM staging_population
    WHERE geocode IS NOT NULL
    ORDER BY geocode, municipality NULLS FIRST, state NULLS FIRST, population NULLS FIRST
),
anchor_peers AS (
    SELECT geocode
    FROM municipalities
    WHERE geocode <> 4100001
    ORDER BY abs(CAST(population AS BIGINT)
                 - (SELECT CAST(population AS BIGINT) FROM municipalities WHERE geocode = 4100001)),
             geocode
    LIMIT 5
),
dim_municipality AS (
    SELECT geocode, municipality, state, population,
           (geocode = 4100001 OR geocode IN (SELECT geocode FROM anchor_peers)) AS is_comparison_group
    FROM municipalities
),
coverage_wide AS (
    SELECT geocode, municipality, state, class_level_0, class_level_1, class_level_2,
           class_level_3, class_level_4, COLUMNS('^y[0-9]{4}$')
    FROM coverage_sheet
),
coverage_long AS (
    SELECT * FROM coverage_wide
    UNPIVOT INCLUDE NULLS (cell FOR year_col IN (COLUMNS('^y[0-9]{4}$')))
),
staging_coverage AS (
    SELECT CAST(geocode AS INTEGER) AS geocode, municipality, state,
           class_level_0, class_level_1, class_level_2, class_level_3, class_level_4,
           CAST(substr(year_col, 2) AS INTEGER) AS year,
           CAST(coalesce(sum(CAST(cell AS DECIMAL(20, 6))), 0) AS DECIMAL(20, 6)) AS area_ha
    FROM coverage_long
    GROUP BY ALL
),
class_paths AS (
    SELECT DISTINCT ON (class_name_en)
           class_level_0, class_level_1, class_level_2, class_level_3, class_level_4, class_name_en
    FROM (
        SELECT DISTINCT class_level_0, class_level_1, class_level_2, class_level_3, class_level_4,
               coalesce(class_level_4, class_level_3, class_level_2, class_level_1, class_level_0) AS class_name_en
        FROM staging_coverage
    )
    ORDER BY class_name_en, class_level_0 NULLS FIRST, class_level_1 NULLS FIRST,
             class_level_2 NULLS FIRST, class_level_3 NULLS FIRST, class_level_4 NULLS FIRST
),
dim_class AS (
    SELECT CAST(row_number() OVER (ORDER BY p.class_name_en) AS INTEGER) AS class_id,
           p.class_level_0, p.class_level_1, p.class_level_2, p.class_level_3, p.class_level_4,
           p.class_name_en, l.class_name_pt
    FROM class_paths p
    LEFT JOIN (SELECT DISTINCT ON (class_name_en) class_name_en, class_name_pt
               FROM class_labels ORDER BY class_name_en, class_name_pt) l
      ON l.class_name_en = p.class_name_en
),
fact_coverage AS (
    SELECT s.geocode, c.class_id, s.year, CAST(sum(s.area_ha) AS DECIMAL(20, 6)) AS area_ha
    FROM staging_coverage s
    JOIN dim_class c
      ON c.class_name_en = coalesce(s.class_level_4, s.class_level_3, s.class_level_2,
                                    s.class_level_1, s.class_level_0)
    WHERE s.geocode IN (SELECT geocode FROM dim_municipality)
    GROUP BY s.geocode, c.class_id, s.year
),
scope AS (
    SELECT DISTINCT ON (slug) slug, municipality, uf FROM export_scope ORDER BY slug
),
export_files AS (
    SELECT DISTINCT file_path,
           regexp_extract(file_path, '^transition/([^/]+)/([^/]+)\.csv$', 1) AS slug,
           regexp_extract(file_path, '^transition/([^/]+)/([^/]+)\.csv$', 2) AS period
    FROM transition_lines
    WHERE regexp_matches(file_path, '^transition/([^/]+)/([^/]+)\.csv$')
),
scoped_files AS (
    SELECT f.file_path, f.slug, f.period, s.municipality, s.uf
    FROM export_files f JOIN scope s ON s.slug = f.slug
),
resolved_slugs AS (
    SELECT s.slug, min(d.geocode) AS geocode
    FROM scope s
    JOIN dim_municipality d ON d.municipality = s.municipality AND d.state = s.uf
    GROUP BY s.slug
    HAVING count(DISTINCT d.geocode) = 1
),
flow_records AS (
    SELECT file_path, line_no,
           regexp_extract(line, '^("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*)$', 1) AS f1,
           regexp_extract(line, '^("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*)$', 2) AS f2,
           regexp_extract(line, '^("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*)$', 3) AS f3
    FROM transition_lines
    WHERE line_no > 1 AND line <> ''
),
flow_parsed AS (
    SELECT file_path,
           trim(CASE WHEN f1 LIKE '"%' THEN replace(f1[2:-2], '""', '"') ELSE f1 END, '"') AS class_from,
           trim(CASE WHEN f2 LIKE '"%' THEN replace(f2[2:-2], '""', '"') ELSE f2 END, '"') AS class_to,
           TRY_CAST(trim(CASE WHEN f3 LIKE '"%' THEN replace(f3[2:-2], '""', '"') ELSE f3 END)
                    AS DECIMAL(20, 6)) AS area_ha
    FROM flow_records
),
staging_transition AS (
    SELECT r.geocode, f.municipality, f.period, p.class_from, p.class_to, p.area_ha
    FROM flow_parsed p
    JOIN scoped_files f ON f.file_path = p.file_path
    JOIN resolved_slugs r ON r.slug = f.slug
),
fact_transition AS (
    SELECT t.geocode, cf.class_id AS class_id_from, ct.class_id AS class_id_to, t.period,
           CAST(sum(t.area_ha) AS DECIMAL(20, 6)) AS area_ha
    FROM staging_transition t
    JOIN dim_class cf ON cf.class_name_pt = t.class_from
    JOIN dim_class ct ON ct.class_name_pt = t.class_to
    GROUP BY t.geocode, cf.class_id, ct.class_id, t.period
)
