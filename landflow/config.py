"""Parameters of the analyses, with the defaults used by the published jobs."""

from __future__ import annotations

from dataclasses import dataclass

# The four decades of the flow exports, as the exported file names spell them.
STANDARD_PERIODS = ("1985-1995", "1995-2005", "2005-2015", "2015-2025")

# First and last year columns of the wide coverage sheet (y1985 .. y2025).
FIRST_YEAR = 1985
LAST_YEAR = 2025

# Farming classes, by their coverage-sheet (English) names.
FARMING_CLASSES_EN = (
    "3.1. Grazing Land",
    "3.2.1.1. Oilseeds",
    "3.2.1.2. Cane",
    "3.2.2.1. Coffee Groves",
    "3.2.2.2. Orchards",
    "3.3. Timber Plantation",
    "3.4. Mixed Farming",
)

# The same farming classes, by their flow-file (Portuguese) labels.
FARMING_CLASSES_PT = (
    "Pasto",
    "Oleaginosas",
    "Cana-de-açúcar",
    "Cafezais",
    "Pomares",
    "Reflorestamento",
    "Mosaico Agrícola",
)


def year_columns(first: int = FIRST_YEAR, last: int = LAST_YEAR) -> list[str]:
    """Names of the wide year columns, ``y1985`` .. ``y2025``."""
    return [f"y{y}" for y in range(first, last + 1)]


@dataclass(frozen=True)
class Params:
    """Every constant of the warehouse and its analyses, in one place.

    anchor            geocode of the municipality the single-entity analyses describe
    k                 size of the comparison group around the anchor (peers by population)
    target_en/_pt     the class whose growth and inflows are studied, in both vocabularies
    origin_pt         the origin class whose share of the target's inflow is reported
    farming_en/_pt    the farming subset for composition and within-subset flows
    periods           the standard flow periods
    scope_state/_uf   the state used by the scope filters (full name / abbreviation)
    """

    anchor: int = 4100001
    k: int = 5
    target_en: str = "4.2. Built-up Area"
    target_pt: str = "Área Construída"
    origin_pt: str = "Pasto"
    farming_en: tuple[str, ...] = FARMING_CLASSES_EN
    farming_pt: tuple[str, ...] = FARMING_CLASSES_PT
    periods: tuple[str, ...] = STANDARD_PERIODS
    first_year: int = FIRST_YEAR
    last_year: int = LAST_YEAR
    scope_state: str = "Campos do Norte"
    scope_uf: str = "CN"
    # Quality-gate expectations for the anchor.
    anchor_population: int = 487213
    anchor_urban_2025_bounds: tuple[float, float] = (0, 43100)
    anchor_flow_period: str = "2015-2025"
    anchor_flow_bounds: tuple[float, float] = (42669, 43531)
    # Row counts of the publisher's full release (coverage before scope, population after).
    expected_coverage_rows: int = 77406
    expected_population_rows: int = 645
    # Tolerances of the reconciliation checks.
    reconcile_relative_tolerance: float = 0.01
    chain_absolute_tolerance: float = 1.0
    # Explicit year columns, when the sheet's years are not first_year..last_year.
    years: tuple[int, ...] | None = None
    # States kept by the population load (None keeps every state).
    population_states: tuple[str, ...] | None = None

    @property
    def year_columns(self) -> list[str]:
        if self.years is not None:
            return [f"y{y}" for y in self.years]
        return year_columns(self.first_year, self.last_year)


DEFAULT = Params()
