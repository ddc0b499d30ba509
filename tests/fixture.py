"""A small invented warehouse input whose answers are worked out by hand.

Five municipalities of state SP and a namesake in MG; three classes (urban,
pasture, cane) with flow labels Urbano, Pasto and Cana. Names and figures are
made up for the tests.
"""

from __future__ import annotations

from landflow.config import Params
from landflow.sources import RawTables

PARAMS = Params(
    anchor=3500101,
    k=3,
    target_en="Urban",
    target_pt="Urbano",
    origin_pt="Pasto",
    farming_en=("Pasture", "Cane"),
    farming_pt=("Pasto", "Cana"),
    periods=("1985-1995", "1995-2005"),
    years=(1985, 1995, 2005),
    first_year=1985,
    last_year=2005,
    population_states=("SP",),
)

POPULATION = [
    # (row_no, uf, uf_code, mun_code, name, population)
    (1, "Estimated population", None, None, None, None),
    (2, "Sigla", "Código UF", "Código município", "Município", "População"),
    (3, "SP", "35", "00101", "Alfa", "1000"),
    (4, "SP", "35.0", "00202", "Béta", "900"),
    (5, "SP", "35", "00303", "Gama", "1100"),
    (6, "SP", "35", "00404", "Delta", "1300"),
    (7, "SP", "35", "00505", "Épsilon", "700"),
    (8, "MG", "31", "00101", "Alfa", "1001"),
    (9, None, None, None, None, None),
    (10, "Source: invented", None, None, None, None),
]

COVERAGE = [
    # (geocode, municipality, biome, class_level_1, y1985, y1995, y2005)
    (3500101, "Alfa", "X", "Urban", 6.0, 12.0, 20.0),
    (3500101, "Alfa", "Y", "Urban", 4.0, 8.0, 10.0),
    (3500101, "Alfa", "X", "Pasture", 70.0, 57.0, 42.0),
    (3500101, "Alfa", "X", "Cane", 20.0, 23.0, 28.0),
    (3500202, "Béta", "X", "Urban", None, 13.0, 13.0),
    (3500202, "Béta", "X", "Pasture", 50.0, 37.0, 37.0),
    (3500303, "Gama", "X", "Urban", 16.0, 17.0, 18.0),
    (3500303, "Gama", "X", "Pasture", 10.0, 10.0, 9.0),
    (3500303, "Gama", "X", "Cane", 24.0, 23.0, 22.0),
]

FLOWS = [
    ("alfa", "1985-1995", ["Urbano,Urbano,10", "Pasto,Urbano,8", "Cana,Urbano,2", "Pasto,Cana,5",
                           "Pasto,Pasto,57", "Cana,Cana,18"]),
    ("alfa", "1995-2005", ["Urbano,Urbano,20", "Pasto,Urbano,5", "Cana,Urbano,5", "Pasto,Cana,10",
                           "Pasto,Pasto,42", "Cana,Cana,18"]),
    ("beta", "1985-1995", ["Pasto,Urbano,13", "Pasto,Pasto,37"]),
    ("gama", "1985-1995", ["Urbano,Urbano,16", "Cana,Urbano,1", "Cana,Cana,23", "Pasto,Pasto,10"]),
    ("gama", "1995-2005", ["Urbano,Urbano,17", "Pasto,Urbano,1", "Pasto,Pasto,9", "Cana,Cana,22",
                           '"Cana","Rio, Lago",1']),
]

SCOPE = [("alfa", "Alfa", "SP"), ("beta", "Béta", "SP"), ("gama", "Gama", "SP"), ("delta", "Delta", "SP")]

LABELS = [("Urban", "Urbano"), ("Pasture", "Pasto"), ("Cane", "Cana")]


def raw_tables(spark) -> RawTables:
    population = spark.createDataFrame(
        [(i + 1, "population.xlsx", r[0], r[1], r[2], r[3], r[4], r[5], None) for i, r in enumerate(POPULATION)],
        "row_id bigint, sheet_file string, row_no int, uf string, uf_code string, mun_code string, "
        "name string, population string, note string",
    )
    coverage = spark.createDataFrame(
        [
            (i + 1, g, m, "São Paulo", b, i, "Land", c, None, None, None, "#000", 1, "ha", a, b2, c2)
            for i, (g, m, b, c, a, b2, c2) in enumerate(COVERAGE)
        ],
        "row_id bigint, geocode bigint, municipality string, state string, biome string, class_code int, "
        "class_level_0 string, class_level_1 string, class_level_2 string, class_level_3 string, "
        "class_level_4 string, color string, class_depth int, unit string, y1985 double, y1995 double, "
        "y2005 double",
    )
    lines, line_id = [], 0
    for slug, period, records in FLOWS:
        start, end = period.split("-")
        path = f"transition/{slug}/{period}.csv"
        for no, text in enumerate([f'"{start}","{end}","Hectares"', *records], start=1):
            line_id += 1
            lines.append((line_id, path, no, text))
    transition_lines = spark.createDataFrame(
        lines, "line_id bigint, file_path string, line_no int, line string"
    ).selectExpr("*", "timestamp'2025-01-01 00:00:00' AS modified_at")
    scope = spark.createDataFrame(SCOPE, "slug string, municipality string, uf string")
    labels = spark.createDataFrame(LABELS, "class_name_en string, class_name_pt string")
    return RawTables(population, coverage, transition_lines, scope, labels)
