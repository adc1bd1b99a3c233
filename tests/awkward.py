"""A small synthetic test dataset with edge-case values, ties and hot keys."""

import csv
import io
import random
from datetime import date, datetime, timedelta

from rentlens import defaults, schemas
from rentlens.functions.text import NO_BREAK_SPACE as NBSP
from rentlens.settings import CAPITAL, SUBURBS, AddressRule, ComunaRule, PlaceRule
from tests import markup

_START = datetime(2025, 9, 28, 23, 59, 59)
_REGION_VALUES = ["caba", "caba", "avellaneda", "lanus", "off the/list %41+"]
_TITLE_VALUES = [
    *(
        None,
        "",
        " ",
        "Alquiler",
        "ALQUILER ",
        "alquiler\t",
        f"Área{NBSP}única, Núñez",
        "🏡 ¡ya!",
    ),
    *(
        'dice "sol", c\\ patio',
        "dos\r\nlíneas\n",
        "solo\rretorno",
        "#1",
        '"',
        "\\",
        "null",
    ),
    *(
        "balco\N{COMBINING ACUTE ACCENT}n grande",
        "dos amb o 4 amb",
        "dosambientes tres amb",
    ),
    *(
        f"Diez{NBSP}AMB",
        "1234567890123456789 amb dos amb monoambiente",
        "007amb",
        "MONOAMBIENTE",
    ),
    *(
        "uno dos tres cuatro cinco",
        "uno dos tres cuatro",
        "Cuatro tres dos uno seis cinco",
    ),
    *(
        " ".join(f"palabra{n}" for n in range(size))
        for size in (19, 20, 24, 25, 26, 31, 32, 40)
    ),
]
_ADDRESS_VALUES = [
    *(
        None,
        "",
        "Sin número",
        " 123",
        "Calle Uno 100",
        "Calle Uno 100",
        "CALLE UNO 100 ",
    ),
    *(
        "calle uno 0199",
        "Calle Uno 7",
        "Calle Uno 99",
        "Calle Uno 000",
        f"Larga {'9' * 25}",
    ),
    *(
        "Av. Corrientes 1800 y Larrea 1300",
        "larrea 1300",
        "100%_real 5",
        "100 y real 5",
    ),
]
_CITY_VALUES = [
    *[CAPITAL] * 8,
    *(
        None,
        "",
        " ",
        "capital federal ",
        " Capital Federal",
        "PALERMO",
        f"{NBSP}Belgrano{NBSP}",
    ),
    *(
        "Núñez",
        "NUÑEZ",
        "Nunez",
        "Martínez",
        "Martnez",
        "Mart\nnez",
        "La Matanza",
        "Centro",
    ),
    *(
        "Partido de La Matanza",
        "PARTIDO DE partido de X",
        "Partido de ",
        "Buenos Aires",
        "Almagro",
    ),
    *("a_b\\c", "axb\\c", "Ciclo A", "Ciclo B", "Cola"),
]
_NEIGHBORHOOD_VALUES = [
    *["Recoleta"] * 6,
    *(
        None,
        "",
        "RECOLETA ",
        "Centro",
        "centro ",
        "Microcentro",
        "Almagro Norte",
        "San Isidro",
    ),
    *("Nuñez", "Nunez", "Ciclo A", "Ciclo B", "Cola", "Zona Ñ. (zona ñ.)"),
]
_CURRENCY_VALUES = [
    "$",
    "$",
    "USD",
    "USD",
    "USD",
    "usd ",
    "$ ",
    " USD",
    "U$S",
    "",
    None,
]
_PRICE_VALUES = [
    0,
    1,
    -705,
    99.99,
    100,
    300,
    450,
    500,
    750.5,
    30000,
    30001,
    65000,
    65001,
    390001,
    564705,
]
_AREA_VALUES = [
    None,
    0,
    -15,
    0.01,
    13.99,
    14,
    36,
    40,
    40,
    40.01,
    40.02,
    44,
    44.99,
    45,
    50,
    55,
    99999.99,
]
_EXPENSE_VALUES = [None, None, 0, 7.05, -7.05, 50, 50.01, 200, 141000, 9999999999]
_COUNT_VALUES = [None, 0, 1, 1, 2, 2, 3, -3, 2**31 - 1]
_STRING_ID_VALUES = [
    None,
    "",
    "7",
    "7",
    "7",
    "007",
    "8",
    "9",
    "emp-1",
    "7\n",
    "9" * 19,
    "14122968",
]
_CARD_TEXT_VALUES = {
    "location_text": [
        *(
            None,
            "",
            "corto",
            "🏡" * 28 + "A, B",
            markup.LOCATION_PREFIX + "Wilde",
            markup.LOCATION_PREFIX + ", ",
        ),
        *(
            markup.LOCATION_PREFIX + place
            for place in (f"Recoleta, {CAPITAL}", CAPITAL, "A, B, C", "A,B")
        ),
    ],
    "price_text": [
        *(
            None,
            "",
            "$",
            "$ 1.234,50",
            f"USD{NBSP}1.200 + $9",
            "U.S$D 5",
            "usd 5",
            "Consultar",
        ),
        *("9" * 18, "9" * 19, "٣", "\N{EM SPACE}12\n3", "-5", "$ 705.000"),
    ],
    "expenses_text": [
        None,
        "",
        "+ $141.000\nexpensas",
        f"$1 ${NBSP}9.500\r\nx",
        "+ $1 exp",
        "12",
    ],
    "area_text": [
        *(None, "", "43,50 m²", "1.200 m²", "1.200,5 m²"),
        *("45m²", " 4", "5,", "nan", "45\n"),
    ],
    "bedrooms_text": [
        None,
        "",
        "2 dorm.",
        "Monoam.",
        "1.5 dorm.",
        f"2{NBSP}dorm.",
        "03",
    ],
}


def _random_timestamp(choice) -> datetime:
    days = choice([0, 0, 1, 7, 8, 14, 28, 29, 35, 49, 70])
    hours = choice([0, 0, 0, 6, 7])
    return _START + timedelta(days=days, hours=hours, seconds=choice([0, 0, 1]))


def _random_listing(choice) -> dict:
    shared_fields = {"city": choice(_CITY_VALUES), "area_m2": choice(_AREA_VALUES)}
    return {
        "id": choice([None, 14122968, -5, 2**63 - 1, *range(200)]),
        "link": choice([None, "a", "B", "é"]),
        "address": choice(_ADDRESS_VALUES),
        "title": choice(_TITLE_VALUES),
        "neighborhood": choice(_NEIGHBORHOOD_VALUES),
        "price": choice(_PRICE_VALUES),
        "currency": choice(_CURRENCY_VALUES),
        "expenses": choice(_EXPENSE_VALUES),
        "bedrooms": choice([None, 1, 1, 1, 2]),
        "rooms": choice(_COUNT_VALUES),
        "state": choice(
            [CAPITAL, CAPITAL, CAPITAL, SUBURBS, SUBURBS, "capital federal"]
        ),
        "comuna": choice([None, "Comuna 1", "COMUNA 1 ", "Comuna 2"]),
        "district": shared_fields["city"],
        "surface_m2": shared_fields["area_m2"],
        **shared_fields,
    }


def _random_snapshot_row(choice) -> dict:
    scraped_at = _random_timestamp(choice) + timedelta(
        microseconds=choice([0, 0, 1, 120_000])
    )
    return {
        "id": choice([*_STRING_ID_VALUES, *map(str, range(20, 50))]),
        "link": choice([None, "", " a "]),
        "direccion": choice(_ADDRESS_VALUES),
        "titulo": choice(_TITLE_VALUES),
        "barrio": choice([*_CITY_VALUES, *["Recoleta"] * 10]),
        "sub_barrio": choice([*_NEIGHBORHOOD_VALUES, *[None] * 10]),
        "precio": choice(
            [None, 0, -705, 250, 250, 300, 30000, 30001, 423000, 564705, 10**18 - 1]
        ),
        "moneda": choice(_CURRENCY_VALUES),
        "expensas": choice([None, 0, 7, 141000, 10**16, 2**63 - 1]),
        "superficie": choice(
            [None, 0.0, 40.0, 40.0, 43.505, 0.125, -0.125, 1e7, 1e30, float("inf")]
        ),
        "dormitorios": choice([*_COUNT_VALUES, 2**31]),
        "ambientes": choice(_COUNT_VALUES),
        "fecha_scrape": scraped_at,
        "region": choice(_REGION_VALUES),
        "loaded_at": scraped_at + timedelta(days=choice([0, 0, 1, 40])),
    }


def _random_card(choice) -> dict:
    return {
        "has_anchor": choice([True] * 9 + [False]),
        "id": choice(_STRING_ID_VALUES),
        "href": choice([None, "", "/depto--1"]),
        "address": choice(_ADDRESS_VALUES),
        "title": choice(_TITLE_VALUES),
        "currency": choice(_CURRENCY_VALUES),
        **{field: choice(texts) for field, texts in _CARD_TEXT_VALUES.items()},
    }


def _random_page(choice, page_id: int) -> dict:
    slug = choice(
        ["capital-federal", "capital-federal", "avellaneda", "avellaneda", "Lanus", ""]
    )
    run_ts = _START + timedelta(days=choice([0, 20, 33]), seconds=choice([0, 1]))
    return {
        "page_id": page_id,
        "url": markup.build_url(
            slug, choice([1, 1, 1, 2, 2, "02", 3, 5, 50, 0, 51, "1\n", "1" * 10, ""])
        ),
        "html": choice(
            [
                None,
                "",
                *[
                    markup.render_page(
                        _random_card(choice) for _ in range(choice([0, 3, 9]))
                    )
                ]
                * 8,
            ]
        ),
        "status": choice([200, 200, 200, 200, 200, 399, 400, 429, None]),
        "run_ts": run_ts,
        "stored_at": run_ts
        + timedelta(hours=choice([0, 1, 1, 900]), microseconds=choice([0, 1])),
    }


def _random_snapshot_file(choice, file_index: int) -> dict:
    content = io.StringIO()
    content.write(
        choice(["", "\N{BYTE ORDER MARK}"]) + ",".join(schemas.SNAPSHOT.names) + "\r\n"
    )
    for _ in range(choice([0, 1, 30, 60])):
        record = list(_random_snapshot_row(choice).values())[
            : choice([13] * 10 + [3, 12, 14])
        ]
        invalid_timestamps = ["2025-02-30 00:00:00", "2025-01-01 00:00:00.5", None]
        record[-1] = choice([record[-1]] * 12 + invalid_timestamps)
        line = io.StringIO()
        csv.writer(line, quoting=choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])).writerow(
            record
        )
        content.write(line.getvalue()[:-2] + choice(["\n", "\r\n", "\n\n", "\r\n\r\n"]))
    suffix = choice(
        ["", "", '1,"never closed\n2,,,,,,,,,,,,2025-01-01 00:00:00\n', "3,cut"]
    )
    file_name = f"datos_scrape_{choice(_REGION_VALUES)}20251001_{file_index:06d}.csv"
    return {
        "file_name": choice(
            [file_name] * 8 + [f"{file_name}.bak", f"notes_{file_index}.csv"]
        ),
        "content": choice(
            [content.getvalue() + suffix] * 8 + [content.getvalue().rstrip(), ""]
        ),
        "landed_at": _random_timestamp(choice),
    }


def generate_tables(seed: int = 0) -> dict[str, list[dict]]:
    choice = random.Random(seed).choice
    listings = [_random_listing(choice) for _ in range(900)]
    listings += listings[:60] + [listings[0]] * 300
    snapshots = [_random_snapshot_row(choice) for _ in range(700)]
    place_rules = [
        *defaults.RULES.places,
        PlaceRule(-1, "city", "A_B\\%", None, "set", None),
        PlaceRule(900, "neighborhood", "%", "zona ñ. (ZONA Ñ.) ", "remove", "ZONA Ñ."),
        PlaceRule(901, "city", "Palermo ", None, "set", "Never Wins"),
        PlaceRule(902, "city", "Nowhere", None, "old_city", None),
    ]
    rates = {
        date(2025, 10, 6): 1300.5,
        date(2025, 10, 12): None,
        date(2025, 10, 26): 0.01,
    }
    return {
        "raw_listings": [*listings, {}, {"id": 1, "currency": "USD"}],
        "published_listings": listings,
        "snapshot_rows": snapshots + snapshots[:50],
        "snapshot_files": [
            _random_snapshot_file(choice, file_index) for file_index in range(30)
        ],
        "search_pages": [_random_page(choice, page_id) for page_id in range(250)],
        "listing_cards": [
            {
                **_random_card(choice),
                "card_id": card_id,
                "region": choice(_REGION_VALUES),
                "run_ts": _START
                + timedelta(days=choice([0, 0, 0, 0, 1, 2, 3, 4, 5, 6])),
                "page_no": choice([1, 2, 4, 70]),
                "card_pos": choice([1, 2, 3]),
            }
            for card_id in range(900)
        ],
        "crawl_regions": [region._asdict() for region in defaults.REGIONS],
        "place_rules": [rule._asdict() for rule in place_rules],
        "comuna_rules": [
            rule._asdict()
            for rule in (ComunaRule(99, "RECOLETA", "Loses"), *defaults.RULES.comunas)
        ],
        "address_rules": [
            rule._asdict()
            for rule in (AddressRule(9, "0%_REAL", "Boedo"), *defaults.RULES.addresses)
        ],
        "exchange_rates": [
            {"rate_date": rate_date, "ars_per_usd": rate}
            for rate_date, rate in {
                **rates,
                date(2025, 11, 2): 0,
                date(2025, 11, 16): 1500,
            }.items()
        ],
    }
