import random
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom.functions.labels import format_percent, format_trillions
from ledgerloom.functions.measures import ratio
from ledgerloom.functions.names import (
    name_similarity,
    spelling_key,
    find_matching_terms,
)
from ledgerloom.functions.parsing import parse_amount, parse_period
from tests.support import amount, make_df


def evaluate(column_fn, inputs, dtype="string") -> list:
    """Apply a column function to each value, or to each tuple of arguments."""
    rows = [row if isinstance(row, tuple) else (row,) for row in inputs]
    if dtype.startswith("decimal"):
        rows = [tuple(map(amount, row)) for row in rows]
    column_names = [f"argument_{n}" for n in range(len(rows[0]))]
    df = make_df(rows, ", ".join(f"{name} {dtype}" for name in column_names))
    return [row[0] for row in df.select(column_fn(*map(F.col, column_names))).collect()]


def test_parse_amount_is_exact_and_rounds_half_away_from_zero():
    cases = {
        "2830000000000000.5": "2830000000000000.5",
        "1.5e+16": "15000000000000000",
        "+5.": "5",
        "-.5": "-0.5",
        "0.0000025": "0.000003",
        "-0.0000025": "-0.000003",
        "0.00000049999999999999999999999999999999999999999": "0",
        "0e+50": "0",
        "7e-99999999999": "0",
        "1" + "0" * 50 + "e-45": "100000",
    }
    assert evaluate(parse_amount, cases) == [Decimal(value) for value in cases.values()]


def test_parse_amount_returns_null_for_invalid_input():
    texts = [
        "",
        "NaN",
        "inf",
        "1,250",
        "(480)",
        " 5",
        "5\n",
        "−5",
        "1e22",
        "1e99999999999",
        None,
    ]
    assert evaluate(parse_amount, texts) == [None] * len(texts)


def test_parse_period_requires_valid_date_prefix():
    texts = [
        "2024-02-29 00:00:00",
        "2025-02-29",
        "2025",
        "2024-6-30",
        "0000-01-01",
        "TTM",
        None,
    ]
    assert evaluate(parse_period, texts) == [date(2024, 2, 29)] + [None] * 6


def test_ratio_is_null_for_null_operand_or_zero_denominator():
    operands = [(1, 3), (1, -2), (1, 0), (None, 1), (1, None)]
    assert evaluate(ratio, operands, "decimal(38,6)") == [1 / 3, -0.5, None, None, None]


def test_format_trillions():
    cases = {
        1_587 * 10**12: "1,587 T",
        -9 * 10**13: "-90 T",
        25 * 10**11: "3 T",
        "2499999999999.999999": "2 T",
        1: "0 T",
        -1: "-0 T",
        0: "0",
        None: None,
    }
    assert evaluate(format_trillions, cases, "decimal(38,6)") == list(cases.values())


def test_format_percent():
    cases = {
        (45, 100): "45.0%",
        (-611, 100): "-611.0%",
        (12_505, -1_000): "-1250.5%",
        (-1, 2_000): "-0.1%",
        ("-4999999.999999", 10**10): "0.0%",
        (0, -5): "0.0%",
        (10**21, "0.000001"): f"{10**29}.0%",
        (1, 0): None,
        (None, 1): None,
    }
    assert evaluate(format_percent, cases, "decimal(38,6)") == list(cases.values())


def test_format_percent_rounds_exactly_around_midpoint():
    rng, cases = random.Random(6), {}
    for _ in range(300):
        tenths = rng.randrange(1, 20_000)
        scale = rng.randrange(1, 10 ** rng.randint(1, 17))
        for offset, expected_tenths in ((-1, tenths), (0, tenths + 1), (1, tenths + 1)):
            numerator = (2 * tenths + 1) * scale + Decimal(offset).scaleb(-6)
            cases[numerator, 2_000 * scale] = (
                f"{expected_tenths // 10}.{expected_tenths % 10}%"
            )
    assert evaluate(format_percent, cases, "decimal(38,6)") == list(cases.values())


def test_term_matching_is_literal_and_case_insensitive():
    matches = evaluate(
        lambda name: find_matching_terms(name, ["net income", "a.c"]),
        ["NET Income A.C", "abc"],
    )
    assert matches == [["net income", "a.c"], []]


def test_spelling_key_ignores_only_case_and_whitespace():
    names = ["Total\N{NO-BREAK SPACE}Revenue ", "TOTAL\tREVENUE", "Tötal-Revenue"]
    assert evaluate(spelling_key, names) == [
        "totalrevenue",
        "totalrevenue",
        "tötal-revenue",
    ]


def test_name_similarity():
    assert evaluate(name_similarity, [("a b", "AB"), ("abcd", "abce"), ("a", "")]) == [
        1,
        0.75,
        0,
    ]
