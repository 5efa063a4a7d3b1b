"""Money arithmetic matches exact decimal arithmetic to the cent."""

import random
from decimal import ROUND_HALF_UP, Context, Decimal, localcontext
from itertools import product
from math import isfinite

import pytest

from tests.support import as_tuples, make_df
from tillhouse.functions.money import mean_sql
from tillhouse.operators.fact import price_sales
from tillhouse.plans.scratch import checkpoint

PRICING_SCHEMA = "quantity bigint, unit_price double, discount_pct bigint"


def round_to_cents(value: Decimal) -> Decimal | None:
    rounded = value.quantize(Decimal("0.01"), ROUND_HALF_UP)
    return rounded if abs(rounded) < 10**16 else None


def compute_expected_pricing(quantity, price, discount) -> tuple:
    with localcontext(Context(prec=400)):
        price = (
            round_to_cents(Decimal(repr(price)))
            if price is not None and isfinite(price)
            else None
        )
        total = (
            None
            if None in (quantity, price, discount)
            else round_to_cents(quantity * price * (100 - discount) / 100)
        )
    return quantity, price, discount, total


def assert_exact_pricing(spark, sales: list[tuple]) -> None:
    assert as_tuples(
        price_sales(checkpoint(make_df(spark, sales, PRICING_SCHEMA)))
    ) == [compute_expected_pricing(*sale) for sale in sales]


def test_half_cents_round_away_from_zero(spark):
    priced_df = price_sales(
        make_df(
            spark,
            [(1, 2.01, 50), (-1, 2.01, 50), (1, 1.005, 0), (3, 10.0, 100)],
            PRICING_SCHEMA,
        )
    )
    assert [str(row.total) for row in priced_df.collect()] == [
        "1.01",
        "-1.01",
        "1.01",
        "0.00",
    ]


def test_pricing_is_exact_for_boundary_values(spark):
    integers = [None, 0, 1, -1, 99, 100, 101, 10**13, 2**53 + 1, 2**63 - 1, -(2**63)]
    prices = [
        None,
        0.0,
        -0.0,
        0.004,
        0.005,
        0.01,
        2.675,
        1e-300,
        9999999999999.99,
        1e13,
        9e15,
        1e16,
        1e300,
    ]
    assert_exact_pricing(
        spark, list(product(integers, [*prices, float("nan"), float("-inf")], integers))
    )


def test_pricing_is_exact_for_random_inputs_on_fast_and_fallback_paths(spark):
    rng = random.Random(7)

    def make_random_sale():
        price = round(
            rng.uniform(-1, 1) * 10 ** rng.randint(0, 11), rng.choice([2, 2, 3])
        )
        return rng.randint(-9, 10 ** rng.randint(1, 7)), price, rng.randint(-10, 120)

    assert_exact_pricing(spark, [make_random_sale() for _ in range(20_000)])


@pytest.mark.parametrize(
    ("amount", "count", "mean"),
    [
        ("201.01", 2, "100.51"),
        ("-201.01", 2, "-100.51"),
        ("100.00", 20_001, "0.00"),
        ("5000000000.00", 10**12 + 1, "0.00"),
        ("NULL", 0, "None"),
    ],
)
def test_mean_avoids_double_rounding(spark, amount, count, mean):
    sql = mean_sql(f"CAST({amount} AS DECIMAL(28, 2))", f"{count}L")
    assert str(spark.sql(f"SELECT {sql}").first()[0]) == mean
