"""Tests for column expressions, with hand-computed expected values."""

from datetime import date, datetime

import pytest

from rentlens import schemas
from rentlens.functions import card_fields
from rentlens.functions.dates import format_run_timestamp, week_start
from rentlens.functions.geography import plain_address, street_block
from rentlens.functions.text import plain_text, without_acutes
from tests.markup import LOCATION_PREFIX
from tests.support import create_df

CASES = {
    card_fields.parse_rooms: {
        "3 Ambientes": 3,
        "2amb": 2,
        "Tres amb": 3,
        "dos amb o 4 amb": 4,
        "Monoambiente": 1,
        "monoambiente o 2 amb": 2,
        "un ambiente": None,
        "dosambientes": None,
        "todos ambientes": 2,
        "2,5 amb": 5,
        None: None,
    },
    card_fields.parse_price: {
        "$ 705.000 + $141.000": 705000,
        "USD 1.200": 1200,
        "$ 1.234,50": 123450,
        "Consultar precio": None,
        "$": None,
    },
    card_fields.parse_expenses: {
        "+ $141.000\nexpensas": 141000,
        "+ $ 9.500": 9500,
        "+ $141.000 expensas": None,
    },
    card_fields.parse_area: {
        "43,50 m²": 43.5,
        "1.200 m²": 1.2,
        "1.200,5 m²": None,
        "45m²": None,
    },
    card_fields.parse_bedrooms: {"2 dorm.": 2, "Monoam.": None, "1.5 dorm.": None},
    card_fields.split_location: {
        LOCATION_PREFIX + "Recoleta, Capital Federal": ("Recoleta", None),
        LOCATION_PREFIX + "Palermo Soho, Palermo": ("Palermo", "Palermo Soho"),
        LOCATION_PREFIX + "Wilde": ("Wilde", "Wilde"),
        LOCATION_PREFIX + "A, B, C": ("C", "A"),
        "short": ("", ""),
        None: (None, None),
    },
    without_acutes: {"Área única, Núñez": "area unica, Nuñez"},
    plain_text: {
        "NÚÑEZ Güemes balco\N{COMBINING ACUTE ACCENT}n": "nunez guemes balcon"
    },
    plain_address: {"Av. Río al 200, Piso 3": "rio 200 piso 3", "Avalos 5": "avalos 5"},
    street_block: {
        " Calle Uno 1250 piso 3": "calle uno#12",
        "Calle Uno 01299": "calle uno#12",
        "Calle Uno 99": "calle uno#",
        "Calle Uno": None,
        " 1250": None,
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_expression_returns_expected_values(spark, function):
    rows = [{"text": text} for text in CASES[function]]
    input_df = create_df(spark, rows, schemas.struct(text=schemas.TEXT))
    assert dict(input_df.select("text", function("text")).collect()) == CASES[function]


def test_date_helpers_handle_timestamp_in_session_timezone_dst_gap(spark):
    dst_gap_time = datetime(2025, 9, 7, 0, 30, 5, 120_000)
    input_df = create_df(
        spark, [{"time": dst_gap_time}], schemas.struct(time=schemas.LOCAL_TIME)
    )
    row = input_df.select(format_run_timestamp("time"), week_start("time")).first()
    assert tuple(row) == ("20250907_003005_120000", date(2025, 9, 1))
