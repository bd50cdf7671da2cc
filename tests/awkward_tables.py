"""Small synthetic input tables that cover dirty data and edge cases."""

import datetime as dt
import math
import random
from collections.abc import Iterator
from pathlib import Path

from tests.support import land

FIRST_DAY = dt.date(2024, 9, 1)
N_DAYS = 62

# The last two sort in opposite orders by code point and by UTF-16 code unit.
LOCATIONS = (
    "Keltuvia",
    "Brovanda",
    'Port "Old", Upper',
    "Drávora",
    "x" * 300,
    "Ｗide",
    "𝔸lpha",
)
EDGE_CASE_NAMES = (
    None,
    "",
    "\t",
    "KELTUVIA",
    "Dra\u0301vora",
    "Dravora",
    "NA",
    "date",
    "a\nb",
    "o'k`\\",
)
INVALID_DATES = (
    None,
    "",
    "n/a",
    "2024-02-30",
    "2024-9-3",
    "03/09/2024",
    "2024-09-03 24:00:00",
)
EXTREME_DATES = (
    "0001-01-01",
    "1582-10-10",
    "2034-01-01",
    "9999-12-31",
    " 2024-09-03T23:59:59\n",
)
INVALID_NUMBERS = (
    None,
    "",
    "NaN",
    "inf",
    "1e999",
    "<5",
    "1,204",
    "12d",
    "0x1p3",
    "١٢",
    ".",
    "1.2.3",
)
EDGE_CASE_NUMBERS = (
    "0",
    "-0",
    "-40",
    "+7",
    "007",
    "7e1",
    ".5",
    "3.",
    "\u00a012\u3000",
    "900000",
)

_HEADERS = (
    ("plain", "location,date,new_cases,population,people_vaccinated,new_deaths"),
    ("plain", "location,date,new_cases,population"),
    ("aliased", None),
    ("aliased", 'date,"entity,pop'),
    ("aliased", "Entity,New Cases,new_cases"),
    ("aliased", '" Country ",Fecha,Nuevos Casos,POP,Vaccinations,"Ref.No, ""old"""'),
    ("a/b=c ü", "Entity,Date,,Total Vaccinations,People Fully Vaccinated,Población"),
    ("007", "location,date,new_cases"),
    ("007", "location,date,newcases,poblacion,total_cases,notes"),
    ("retired", "<html>"),
)
_EDGE_CASE_LINES = (
    "",
    ",",
    " ",
    "Keltuvia",
    '"a"b,"NA",x"y,"",\\N',
    '"Keltuvia","2024-09-02","4","9"',
)
_MALFORMED_LINES = ('Keltuvia,"cut', 'a,"b""', "1,2,3,4,5,6,7")


def write_all_tables(folder: Path) -> None:
    """Write all six tables in random row order, splitting the larger ones across files."""
    rng = random.Random(7)
    tables = {
        "daily_reports": _numbered(rng, _generate_daily_reports(rng)),
        "agency_reports": _numbered(rng, _generate_agency_reports(rng)),
        "report_revisions": list(_generate_revisions(rng)),
        "watchlists": list(_generate_watchlists()),
        "feed_files": [
            (file_id, feed, file_id // 3, f"{file_id}.csv", header, None)
            for file_id, (feed, header) in enumerate(_HEADERS)
        ],
        "feed_lines": list(_generate_feed_lines(rng)),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        for part in range(2):
            land(folder, name, rows[part::2])


def _numbered(rng: random.Random, rows: Iterator[dict]) -> list[dict]:
    rows = list(rows)
    src_orders = rng.sample(range(-len(rows), 5 * len(rows)), len(rows))
    return [row | {"src_order": src_order} for row, src_order in zip(rows, src_orders)]


def _maybe_inject_edge_case(
    rng: random.Random, default: object, edge_cases: tuple, probability: float = 0.05
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_name(rng: random.Random, location: str) -> str | None:
    return _maybe_inject_edge_case(
        rng, location, (*EDGE_CASE_NAMES, f" {location}", f"{location}\u00a0\n")
    )


def _generate_number(rng: random.Random, value: int) -> str | None:
    return _maybe_inject_edge_case(rng, str(value), INVALID_NUMBERS + EDGE_CASE_NUMBERS)


def _date_from_offset(day_offset: int) -> dt.date:
    return FIRST_DAY + dt.timedelta(days=day_offset)


def _generate_timestamp(rng: random.Random, day_offset: int) -> dt.datetime | None:
    times = (dt.time.min, dt.time(12), dt.time.max)
    return _maybe_inject_edge_case(
        rng,
        dt.datetime.combine(_date_from_offset(day_offset), rng.choice(times)),
        (None,),
    )


def _generate_daily_reports(rng: random.Random) -> Iterator[dict]:
    for location_index, location in enumerate(LOCATIONS):
        total_cases = 0
        for day_offset in range(N_DAYS):
            cases = round(60 + 50 * math.sin((day_offset - 2 * location_index) / 8))
            total_cases += cases
            for duplicate_index in range(
                4
                if location == "Keltuvia"
                else _maybe_inject_edge_case(rng, 1, (0, 2), 0.1)
            ):
                yield {
                    "location": _generate_name(rng, location),
                    "date": _maybe_inject_edge_case(
                        rng,
                        str(_date_from_offset(day_offset)),
                        INVALID_DATES + EXTREME_DATES,
                    ),
                    "population": _generate_number(rng, 12_347 * (location_index + 1)),
                    "new_cases": _generate_number(rng, cases + duplicate_index),
                    "total_cases": _generate_number(rng, total_cases),
                    "new_deaths": _generate_number(rng, cases // 20),
                    "total_deaths": _generate_number(rng, total_cases // 20),
                    "people_vaccinated": _maybe_inject_edge_case(
                        rng, None, ("0", "50", str(total_cases)), 0.3
                    ),
                    "continent": rng.choice(
                        (None, " ", "North", " South") if location_index else (None,)
                    ),
                    "notes": _maybe_inject_edge_case(
                        rng, None, ('a,"b"\\', "two\nlines", "\r", " ", "")
                    ),
                    "received_at": _generate_timestamp(
                        rng, day_offset + _maybe_inject_edge_case(rng, 1, (-3, 9, 40))
                    ),
                }
    for day_offset in range(40):
        day = str(_date_from_offset(day_offset))
        yield {"location": "Flat", "date": day, "new_cases": "3", "population": "7001"}
        yield {
            "location": "Unpeopled",
            "date": day,
            "new_cases": "3",
            "population": "0",
        }
        weekly_cases = "70" if day_offset % 7 == 0 else "0"
        yield {
            "location": "Weekly",
            "date": day,
            "new_cases": weekly_cases,
            "population": "9001",
        }
        yield {
            "location": "Placeholder",
            "date": str(_date_from_offset(day_offset + 40)),
            "population": "5",
        }
    yield {}


def _generate_agency_reports(rng: random.Random) -> Iterator[dict]:
    for location in (*LOCATIONS[:3], "Agency only"):
        for day_offset in rng.choices(range(-5, N_DAYS), k=40):
            yield {
                "country": rng.choice((None, "Elsewhere")),
                "entity": _generate_name(rng, location),
                "fecha": _maybe_inject_edge_case(
                    rng,
                    f"{_date_from_offset(day_offset):%d/%m/%Y}",
                    (*INVALID_DATES, "31/09/2024"),
                ),
                "nuevos_casos": _generate_number(rng, rng.choice((60, 109, 110))),
                "poblacion": _generate_number(rng, 5000),
                "total_vaccinations": "99",
                "people_fully_vaccinated": rng.choice((None, "8")),
            }


def _generate_revisions(rng: random.Random) -> Iterator[dict]:
    for revision_id in range(150):
        revision = {
            "revision_id": revision_id,
            "location": _generate_name(rng, rng.choice((*LOCATIONS[:3], "New place"))),
            "date": _maybe_inject_edge_case(
                rng,
                str(_date_from_offset(rng.randrange(0, N_DAYS + 9, 4))),
                INVALID_DATES,
            ),
            "new_cases": _generate_number(rng, rng.randrange(200)),
            "population": _generate_number(rng, 20_011),
            "people_vaccinated": rng.choice((None, "3")),
            "withdrawn": rng.choice((None, False, False, True)),
            "issued_at": _generate_timestamp(rng, N_DAYS),
        }
        yield from [revision] * _maybe_inject_edge_case(rng, 1, (2, 3), 0.2)


def _generate_watchlists() -> Iterator[tuple]:
    watchlists = (
        ("Keltuvia", "Brovanda", "Keltuvia"),
        (*LOCATIONS, "Flat", "Unpeopled", "Weekly", "KELTUVIA", "date", "o'k`\\"),
        (None,),
        (" Keltuvia", "brovanda", "Nowhere", ""),
        ("Placeholder",),
        ("Flat", None),
    )
    return (
        (list_id, entry)
        for list_id, entries in enumerate(watchlists)
        for entry in entries
    )


def _generate_feed_lines(rng: random.Random) -> Iterator[tuple]:
    def format_csv_field(value: str | None) -> str:
        text = (value or "").replace("\n", " ")
        return '"' + text.replace('"', '""') + '"' if set(text) & set(',"') else text

    unknown_file_id = len(_HEADERS)
    for file_id in range(unknown_file_id + 1):
        lines = [
            *_EDGE_CASE_LINES,
            *(_MALFORMED_LINES if file_id in (1, unknown_file_id) else ()),
        ]
        for day_offset in rng.choices(range(30, N_DAYS), k=60):
            numeric_fields = (
                _generate_number(rng, base_value)
                for base_value in (day_offset, 4001, 7, 1)
            )
            values = (
                _generate_name(rng, rng.choice(LOCATIONS[:3])),
                str(_date_from_offset(day_offset)),
                *numeric_fields,
            )
            lines.append(",".join(map(format_csv_field, values)))
        yield from ((file_id, 3 * line_no, line) for line_no, line in enumerate(lines))
