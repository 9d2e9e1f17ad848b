from collections import defaultdict
from datetime import datetime

from tests import builders
from tests.builders import make_line
from tests.comparing import assert_same_rows, rows
from tillroll.operators import returns
from tillroll.plans.inputs import read_typed_history


def test_return_netting_matches_running_balance_reference(spark, odd_data):
    lines = read_typed_history(spark, odd_data)
    transactions_by_key = defaultdict(list)
    for _, code, _, quantity, timestamp, price, customer, _ in set(rows(lines)):
        if None not in (code, timestamp, customer) and quantity and (price or 0) > 0:
            transactions_by_key[customer, code].append(
                (timestamp, quantity < 0, abs(quantity))
            )

    expected = []
    for key, transactions in transactions_by_key.items():
        purchased = returned = unmatched = balance = 0
        for _, is_return, units in sorted(transactions):
            if is_return:
                returned = returned + units
                unmatched = unmatched + max(units - balance, 0)
                balance = max(balance - units, 0)
            else:
                purchased = purchased + units
                balance = balance + units
        if returned:
            expected.append((*key, purchased, returned, unmatched, balance))
    assert_same_rows(rows(returns.return_netting(lines)), expected)


def test_return_matches_latest_purchase_as_of_return_time(spark):
    def make_line_on_day(day, **overrides):
        return make_line(invoice_date=f"2024-01-{day:02} 10:00:00", **overrides)

    lines = [
        make_line_on_day(1, invoice_no="C0", quantity=-1),
        make_line_on_day(2, invoice_no="9", quantity=9),
        make_line_on_day(3, invoice_no=None, quantity=8),
        make_line_on_day(3, invoice_no="2", quantity=2),
        make_line_on_day(3, invoice_no="2", quantity=3),
        make_line_on_day(3, invoice_no="C1", quantity=-1),
        make_line_on_day(5, invoice_no="C2", quantity=-1),
        make_line_on_day(5, invoice_no="C3", quantity=-1, stock_code=None),
        make_line_on_day(4, invoice_no="4", stock_code=None),
        make_line_on_day(6, invoice_no="6"),
    ]
    matched_df = returns.return_matching(builders.make_typed_df(spark, lines))
    expected_sale = ("2", datetime(2024, 1, 3, 10), 3)
    assert_same_rows(
        rows(
            matched_df.select(
                "invoice_no", "sale_invoice_no", "sale_ts", "sale_quantity"
            )
        ),
        [
            ("C0", None, None, None),
            ("C1", *expected_sale),
            ("C2", *expected_sale),
            ("C3", None, None, None),
        ],
    )
