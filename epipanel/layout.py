"""Standard feed columns and the schemas of derived tables."""

# Standard column names mapped to their source aliases, in priority order.
ALIASES = {
    "location": ("entity", "location_name", "country", "country_name"),
    "date": ("fecha",),
    "population": ("pop", "poblacion"),
    "new_cases": ("newcases", "nuevos_casos"),
    "people_vaccinated": (
        "people_fully_vaccinated",
        "total_vaccinations",
        "vaccinations",
    ),
}
STANDARD_COLUMNS = tuple(ALIASES)
REQUIRED_COLUMNS = ("location", "date", "new_cases", "population")

# A numeric value in any of these columns distinguishes a real report from a placeholder row.
SIGNAL_COLUMNS = (
    "new_cases",
    "total_cases",
    "new_deaths",
    "total_deaths",
    "people_vaccinated",
    "people_fully_vaccinated",
    "total_vaccinations",
)

DAY_KEY = ("location", "date")
PANEL_FIGURES = ("new_cases", "population", "people_vaccinated")
PANEL_COLUMNS = (*DAY_KEY, *PANEL_FIGURES)
PANEL_SCHEMA = """
    location string, date date, new_cases double, population double, people_vaccinated double"""

INCIDENCE_VALUES = ("incidence_daily", "incidence_7d")
GROWTH_VALUES = ("cases_7d", "cases_7d_prev", "growth_7d")
METRIC_COLUMNS = (*DAY_KEY, *INCIDENCE_VALUES, *GROWTH_VALUES)
METRIC_SCHEMA = """
    location string, date date, incidence_daily double, incidence_7d double, cases_7d double,
    cases_7d_prev double, growth_7d double"""
