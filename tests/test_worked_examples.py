"""Small synthetic datasets with hand-computed results, covering each query's ties, nulls and boundary conditions."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from tests import builders
from tests.comparing import assert_same_rows, rows
from tillroll.plans import named_queries


def make_sale(
    day="2024-01-15", who=7, price=1.0, code="MUG", n=1, order="1", **overrides
):
    """Build an invoice line for ``n`` units. ``day`` is a date (time defaults to 10:00), a timestamp or None."""
    timestamp = day and (day if " " in day else f"{day} 10:00:00")
    fields = {
        "customer_id": who,
        "unit_price": price,
        "stock_code": code,
        "quantity": n,
        "invoice_no": order,
    }
    return builders.make_line(invoice_date=timestamp, **fields, **overrides)


def parse_date(iso_date):
    return date.fromisoformat(iso_date)


TEN_AM = datetime(2024, 1, 15, 10)
DISTINCT_COUNT_SALES = [
    make_sale(),
    make_sale(),
    make_sale(who=7.9, order=None, code=None),
    make_sale(who=8, order=" 1", code="mug"),
    make_sale(who=9, n=0),
]

# Query name -> (input lines, space-separated columns to compare or "" for all, expected rows).
CASES = {
    "distinct_orders": (DISTINCT_COUNT_SALES, "", [(3,)]),
    "distinct_customers": (DISTINCT_COUNT_SALES, "", [(2,)]),
    "distinct_products": (DISTINCT_COUNT_SALES, "", [(3,)]),
    "customer_rfm": (
        [
            make_sale("2024-01-10 00:00:00", 1, 50),
            make_sale("2024-01-01", 1, 50, order=None),
            make_sale("2024-01-09 23:59:59", 2, 30),
        ]
        + [
            make_sale("2024-01-05", 3, 30),
            make_sale("2024-01-05", 4, 20),
            make_sale("2024-01-01", 5, 10),
            make_sale(None, 6, 99),
        ],
        "",
        [(1, 0, 2, 100.0, 5, 5, 5), (2, 1, 1, 30.0, 4, 1, 3), (3, 5, 1, 30.0, 2, 1, 3)]
        + [(4, 5, 1, 20.0, 2, 1, 2), (5, 9, 1, 10.0, 1, 1, 1)],
    ),
    "cohort_retention": (
        [
            make_sale("2023-12-31", 1),
            make_sale("2023-12-01", 2, 2),
            make_sale("2024-02-01", 1, 4),
            make_sale("2024-02-29", 1, 8),
        ]
        + [make_sale("2024-02-02", 3, 16), make_sale(None, 2)],
        "",
        [
            (parse_date("2023-12-01"), 0, 2, 2, 1.0, 3.0),
            (parse_date("2023-12-01"), 2, 1, 2, 0.5, 12.0),
        ]
        + [(parse_date("2024-02-01"), 0, 1, 1, 1.0, 16.0)],
    ),
    "customer_revenue_bridge": (
        [
            make_sale("2023-12-05", 1, 10),
            make_sale("2023-12-05", 2, 5),
            make_sale("2023-12-05", 3, 0.001),
            make_sale(None, 4),
        ]
        + [
            make_sale("2024-01-05", 1, 7),
            make_sale("2024-01-05", 3, 1),
            make_sale("2024-01-05", 4, 2),
            make_sale("2024-03-05", 1, 6),
        ],
        "",
        [(2023, 12, 15.0, 15.0, 0.0, 0.0, 0.0), (2024, 1, 10.0, 2.0, 0.0, -2.0, 5.0)]
        + [(2024, 3, 6.0, 0.0, 6.0, 0.0, 0.0)],
    ),
    "repurchase_intervals": (
        [make_sale(f"2024-01-{day:02}", 1) for day in (1, 2, 4, 9, 21)]
        + [
            make_sale("2024-01-01 23:00:00", 1),
            make_sale("2024-01-01", 2),
            make_sale("2024-01-01 11:00:00", 2),
            make_sale(None, 2),
        ],
        "",
        [(1, 5, 5.0, 3.5, 12)],
    ),
    "rolling_active_customers": (
        [
            make_sale(f"2024-01-{day:02}", customer_id)
            for day, customer_id in [(1, 1), (7, 2), (8, 2), (28, 3), (29, 3)]
        ]
        + [make_sale(None, 4)],
        "",
        [
            (parse_date("2024-01-01"), 1, 1, 1),
            (parse_date("2024-01-07"), 1, 2, 2),
            (parse_date("2024-01-08"), 1, 1, 2),
        ]
        + [(parse_date("2024-01-28"), 1, 1, 3), (parse_date("2024-01-29"), 1, 1, 2)],
    ),
    "kpi_cube": (
        [
            make_sale(price=1.01, country=None),
            make_sale(None, price=2, n=2, order=None, country=None),
        ],
        "level year revenue n_orders avg_basket_value avg_basket_units",
        [(level, None, 5.01, 2, 2.51, 1.5) for level in ("all", "country")]
        + [
            (level, 2024, 1.01, 1, 1.01, 1.0)
            for level in ("year", "month", "country_year", "country_month")
        ]
        + [
            (level, None, 4.0, 1, 4.0, 2.0)
            for level in ("year", "month", "country_year", "country_month")
        ],
    ),
    "basket_percentiles": (
        [
            make_sale(price=9),
            make_sale(price=2.5, n=2, order="2"),
            make_sale(n=5, order="3"),
            make_sale(price=0.25, n=8, order=None),
        ],
        "",
        [(p, 2.0, 1) for p in range(1, 26)]
        + [(p, 5.0, 2 if p <= 50 else 5) for p in range(26, 76)]
        + [(p, 9.0, 8) for p in range(76, 101)],
    ),
    "top_products_per_country": (
        [make_sale(code=code, country=None) for code in [None, "a", *"ABCDEFGHI"]]
        + [make_sale(), make_sale(code=None, n=2)],
        "country rank stock_code units",
        [(None, rank, code, 1) for rank, code in enumerate("ABCDEFGHIa", start=1)]
        + [("Norvalia", 1, None, 2), ("Norvalia", 2, "MUG", 1)],
    ),
    "monthly_product_ranks": (
        [make_sale("2023-12-01", code=code) for code in [None, *"ABCDEFGHIJ"]]
        + [
            make_sale("2024-01-01", code=None, n=2),
            make_sale("2024-01-01", code="Z"),
            make_sale("2024-03-01", code="Z"),
            make_sale(None),
        ],
        "month rank stock_code previous_rank",
        [(12, rank, code, None) for rank, code in enumerate("ABCDEFGHIJ", start=1)]
        + [(1, 1, None, 11), (1, 2, "Z", None), (3, 1, "Z", None)],
    ),
    "daily_revenue_rolling": (
        [
            make_sale("2023-12-31"),
            make_sale("2024-01-06", price=2),
            make_sale("2024-01-07", price=4),
            make_sale("2024-01-27", price=8),
        ]
        + [make_sale("2024-01-28", price=16), make_sale(None)],
        "revenue revenue_7d revenue_28d revenue_ytd",
        [
            (1.0, 1.0, 1.0, 1.0),
            (2.0, 3.0, 3.0, 2.0),
            (4.0, 6.0, 7.0, 6.0),
            (8.0, 8.0, 15.0, 14.0),
        ]
        + [(16.0, 24.0, 30.0, 30.0)],
    ),
    "weekday_hour_sales": (
        [
            make_sale("2024-03-10 02:00:00"),
            make_sale("2024-03-17 02:59:59", order=None),
            make_sale("2024-03-11 00:00:00"),
            make_sale(None),
        ],
        "",
        [(7, 2, 2, 1, 2.0), (1, 0, 1, 1, 1.0)],
    ),
    "country_year_over_year": (
        [
            make_sale("2021-05-01", country=None),
            make_sale("2023-05-01", price=2, country=None),
        ]
        + [
            make_sale("2024-05-31", price=3, country=None),
            make_sale("2023-05-01", price=0.001),
            make_sale("2024-05-01"),
        ],
        "country year prior_revenue growth_ratio",
        [(None, 2021, None, None), (None, 2023, None, None), (None, 2024, 2.0, 1.5)]
        + [("Norvalia", 2023, None, None), ("Norvalia", 2024, 0.0, None)],
    ),
    "price_volume_bridge": (
        [
            make_sale("2023-05-01", price=2, n=10, code=None),
            make_sale("2023-05-01", price=7, code="OLD"),
            make_sale("2024-06-01"),
        ]
        + [
            make_sale("2024-05-01", price=3, n=12, code=None),
            make_sale("2024-05-01", price=5, code="NEW"),
        ],
        "",
        [(2024, 5, 27.0, 4.0, 12.0, 5.0, -7.0, 41.0)],
    ),
    "product_labels": (
        [
            make_sale(description=description, n=n)
            for description in ("b", "B", None)
            for n in (1, 2)
        ]
        + [
            make_sale(description=None, n=3),
            make_sale(code="PIN", description=None),
            make_sale(code=None),
        ],
        "",
        [("MUG", "B", 2, 2, 7), ("PIN", None, 0, 0, 1)],
    ),
    "product_seasonality": (
        [
            make_sale("2023-09-01"),
            make_sale("2024-09-30"),
            make_sale("2024-08-31", n=2),
            make_sale("2024-12-31", code="TREE", n=4),
        ]
        + [make_sale(None, n=9), make_sale(code=None, n=9)],
        "",
        [("MUG", 4, 8, 0.5, 2 / 3), ("TREE", 4, 12, 1.0, 4 / 3)],
    ),
    "product_abc": (
        [
            make_sale(code=code, price=price)
            for code, price in {"A": 80, "B": 10, None: 5, "C": 5}.items()
        ],
        "",
        [
            ("A", 80.0, 1, 0.8, "A"),
            ("B", 10.0, 2, 0.9, "B"),
            ("C", 5.0, 3, 0.95, "B"),
            (None, 5.0, 4, 1.0, "C"),
        ],
    ),
    "product_price_history": (
        [
            make_sale("2024-01-01"),
            make_sale("2024-01-01", price=2),
            make_sale("2024-01-09", price=2),
            make_sale("2024-01-10", price=2),
        ]
        + [
            make_sale("2024-01-10"),
            make_sale("2024-01-10", n=2),
            make_sale("2024-01-11", price=2),
            make_sale(None),
            make_sale(code=None),
        ],
        "",
        [
            ("MUG", parse_date("2024-01-01"), parse_date("2024-01-10"), 2.0, 2),
            ("MUG", parse_date("2024-01-10"), parse_date("2024-01-11"), 1.0, 1),
        ]
        + [("MUG", parse_date("2024-01-11"), None, 2.0, 1)],
    ),
    "quantity_outliers": (
        [
            make_sale(n=n, code=code)
            for n in (1, 1, 2, 3, 4, 35, 36)
            for code in ("MUG", None)
        ],
        "stock_code quantity median_quantity",
        [("MUG", 36, 3.5)],
    ),
    "price_elasticity": (
        [
            make_sale(order=str(i), price=2 ** (i % 3), n=16 >> 2 * (i % 3), code=code)
            for i in range(30)
            for code in ("A", None)
        ]
        + [
            make_sale(order=str(i), price=1 + i % 3, n=1, code="FLAT")
            for i in range(30)
        ]
        + [make_sale(order=str(i), price=1 + i % 3, code="FEW") for i in range(29)]
        + [make_sale(order=str(i), price=1 + i % 2, code="TWO") for i in range(30)],
        "",
        [("A", 30, -2.0, round(math.log(16), 4)), ("FLAT", 30, 0.0, 0.0)],
    ),
    "gross_to_net_revenue": (
        [
            make_sale(price=10),
            make_sale(price=10),
            make_sale(price=0.125, n=-1),
            make_sale(who=None, price=4),
            make_sale(who=None, n=-2),
        ]
        + [
            make_sale(None, n=-3),
            make_sale("2024-02-01", n=0),
            make_sale("2024-02-01", price=0),
        ],
        "",
        [
            (2024, 1, 10.0, -0.13, 4.0, -2.0, 11.87),
            (None, None, 0.0, -3.0, 0.0, 0.0, -3.0),
        ],
    ),
    "product_return_rates": (
        [
            make_sale(n=2),
            make_sale(n=-3),
            make_sale(n=-3),
            make_sale(who=None, n=-1),
            make_sale(code=None, n=-1),
            make_sale(None, code="PIN"),
        ],
        "",
        [("MUG", 2, 3, 1.5), (None, 0, 1, None), ("PIN", 1, 0, 0.0)],
    ),
    "invoice_conflicts": (
        [
            make_sale(),
            make_sale(None, country=None),
            make_sale(order=None),
            make_sale(who=8, order=None),
        ]
        + [
            make_sale(order="2"),
            make_sale(order="2", country="NORVALIA"),
            make_sale(None, order="3"),
            make_sale(None, 8, order="3"),
        ],
        "",
        [("2", 2, 1, 2, 1, TEN_AM, TEN_AM), ("3", 2, 2, 1, 0, None, None)],
    ),
    "duplicate_lines": (
        [
            make_sale(),
            make_sale(who=7.5),
            make_sale(),
            make_sale(n=2),
            make_sale(code="mug"),
            make_sale(None, None, n=-1),
        ]
        + [make_sale("2024-02-30", math.nan, n=-1)],
        "quantity invoice_ts customer_id n_copies",
        [(1, TEN_AM, 7, 3), (-1, None, None, 2)],
    ),
    "spelling_variants": (
        [
            make_sale(),
            make_sale(n=2),
            make_sale(code="mug ", country="NORVALIA", n=4),
            make_sale(code="mug ", country=None, n=8),
        ],
        "",
        [
            ("country", "NORVALIA", "Norvalia", 1, 4.0),
            ("stock_code", "mug ", "MUG", 2, 12.0),
        ],
    ),
    "approx_best_sellers": (
        [
            make_sale(n=1995),
            make_sale(n=1995),
            make_sale(code="EDGE", n=4),
            make_sale(code="RARE"),
            make_sale(code=None, n=9000),
        ],
        "",
        [("MUG", 1995), ("EDGE", 4)],
    ),
    "product_pair_rules": (
        [
            make_sale(order=str(i), code=code)
            for code, order_ids in {"a": range(8), "B": range(3, 9)}.items()
            for i in order_ids
        ]
        + [make_sale(order=str(i), code="C") for i in (0, 1, 2, 3, 9)]
        + [
            make_sale(order="3", code="a", n=2),
            make_sale(order="x", code=None),
            *(make_sale(order=None, code=code) for code in "aC"),
        ],
        "",
        [("B", "a", 5, 5 / 6, 5 / 8, (5 / 6) / (8 / 10))],
    ),
}


@pytest.fixture(scope="module")
def answers(spark, tmp_path_factory):
    """Yield result futures by query name. Small queries spend most of their time waiting, so they run concurrently."""

    def run_query(name, data_dir):
        return rows(
            named_queries()[name](spark, data_dir).select(CASES[name][1].split() or "*")
        )

    with ThreadPoolExecutor(3) as pool:
        yield {
            name: pool.submit(
                run_query,
                name,
                builders.write_tables(
                    tmp_path_factory.mktemp(name), invoice_lines=lines
                ),
            )
            for name, (lines, _, _) in CASES.items()
        }


@pytest.mark.parametrize("name", CASES)
def test_query_matches_hand_computed_result(answers, name):
    assert_same_rows(answers[name].result(), CASES[name][2])
