import unicodedata
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tallyhouse.functions.dates import (
    date_key,
    date_from_key,
    floor_to_half_hour,
    month_label,
    quarter_label,
)
from tallyhouse.functions.money import allocate_freight, with_amounts
from tallyhouse.functions.positions import LogPosition, above
from tallyhouse.functions.text import WHITE_SPACE, normalized, strip_whitespace
from tallyhouse.operators.rows import create_literal_df
from tallyhouse.sources.schemas import ORDER_LINE
from tallyhouse.staging.dimensions import build_calendar

# Synthetic strings covering whitespace, escaping and Unicode normalization edge cases.
TEXTS = [
    "",
    "a",
    "a b",
    "it's \\ fine",
    WHITE_SPACE,
    *(f"{space}x{space}" for space in WHITE_SPACE),
    "\N{ZERO WIDTH SPACE}x",
    "x\N{LATIN SMALL LETTER A WITH GRAVE}",
    "e\N{COMBINING ACUTE ACCENT} ",
    "\N{ANGSTROM SIGN}",
    "q\N{COMBINING DOT ABOVE}\N{COMBINING DOT BELOW}",
    "\N{HANGUL CHOSEONG KIYEOK}\N{HANGUL JUNGSEONG A}",
    "\N{LATIN SMALL LIGATURE FI}\N{GRINNING FACE}",
]


def test_text_normalization_matches_python(spark):
    df = create_literal_df(
        spark,
        [(text, text) for text in [*TEXTS, None]],
        {"raw": "string", "text": "string"},
    )
    for raw, normalized_text, stripped_text in (
        normalized(df, "text").withColumn("bare", strip_whitespace("raw")).collect()
    ):
        assert stripped_text == (raw and raw.strip())
        assert normalized_text == (
            unicodedata.normalize("NFC", raw or "").strip() or None
        )


@pytest.mark.parametrize(
    ("price", "quantity", "discount", "price_in_cents", "amounts"),
    [
        ("1.25", 3, "0.15", False, ("3.75", "0.56", "3.19")),
        ("2.345", 3, "0", False, ("7.04", "0", "7.04")),
        ("2.345", 3, "0", True, ("7.05", "0", "7.05")),
        ("0.005", -1, "0.5", False, ("-0.01", "-0.01", "0")),
        (
            "99999999.9999",
            2_000_000_000,
            "0.5",
            False,
            ("1999999999998e5", "999999999999e5", "999999999999e5"),
        ),
    ],
)
def test_amounts_are_rounded_at_each_step(
    spark, price, quantity, discount, price_in_cents, amounts
):
    lines_df = create_literal_df(spark, [(1, 1, price, quantity, discount)], ORDER_LINE)
    assert with_amounts(lines_df, price_in_cents=price_in_cents).first()[-3:] == tuple(
        map(Decimal, amounts)
    )


def test_freight_allocation_rounds_half_away_from_zero(spark):
    cases = [("10", 3), (None, 2), ("0.01", 2), ("-0.01", 2), ("0.0099", 2)]
    orders_df = create_literal_df(
        spark, cases, {"freight": "decimal(12,4)", "lines": "bigint"}
    )
    shares = [
        str(share)
        for (share,) in orders_df.select(
            allocate_freight("freight", col("lines"))
        ).collect()
    ]
    assert shares == ["3.33", "0.00", "0.01", "-0.01", "0.00"]


def test_date_key_is_null_outside_calendar_range(spark):
    timestamps = [
        ("1989-12-31 23:59:59",),
        ("1990-01-01",),
        ("2030-12-31 23:59:59",),
        ("2031-01-01",),
        (None,),
    ]
    keys_df = create_literal_df(spark, timestamps, {"moment": "timestamp_ntz"}).select(
        date_key("moment")
    )
    assert [key for (key,) in keys_df.collect()] == [
        None,
        19900101,
        20301231,
        None,
        None,
    ]


def test_labels_ignore_dst_gap_in_session_time_zone(spark):
    df = create_literal_df(
        spark, [("2025-10-05 02:29:59.999",)], {"moment": "timestamp_ntz"}
    )
    labels = df.select(
        floor_to_half_hour("moment"), month_label("moment"), quarter_label("moment")
    ).first()
    assert tuple(labels) == (datetime(2025, 10, 5, 2), "2025-10", "2025-Q4")


def test_calendar_contains_every_date_with_correct_attributes(spark):
    rows = (
        build_calendar(spark)
        .withColumn("from_key", date_from_key("date_key"))
        .collect()
    )
    assert len(rows) == (date(2031, 1, 1) - date(1990, 1, 1)).days
    for row in rows:
        day = row.full_date
        date_parts = (
            day.day,
            f"{day:%A}",
            day.isoweekday(),
            day.month,
            f"{day:%B}",
            (day.month + 2) // 3,
            day.year,
        )
        assert tuple(row) == (
            int(f"{day:%Y%m%d}"),
            day,
            *date_parts,
            day.isoweekday() > 5,
            day,
        )


def test_above_compares_lsn_and_sequence_value(spark):
    positions = [(lsn, seq) for lsn in "abc" for seq in "123"]
    df = create_literal_df(
        spark, positions, {"start_lsn": "string", "seq_val": "string"}
    )
    assert [
        tuple(row) for row in df.filter(above(LogPosition("b", "2"))).collect()
    ] == positions[5:]
    assert df.filter(above(None)).count() == 9
