from datetime import datetime

import pytest

from tests import brute_force, builders
from tests.comparing import assert_same_rows, rows
from tillroll.plans.files import decode_sales_messages
from tillroll.schema import MESSAGE_TYPES
from tillroll.streaming.sources import from_kafka

# Synthetic payloads; most are intentionally malformed.
EDGE_CASE_MESSAGES = [
    b'{"InvoiceNo":"1","Quantity":6,"UnitPrice":2.55,"CustomerID":11.0,"InvoiceDate":"2024-03-10 02:30:00"}',
    b' {\n"Quantity" : "6", "UnitPrice":" 2.55", "Country":"", "Description":"\\u00c9 \\"Quantity\\": 5, \\\\"} ',
    b'{"InvoiceNo":3003000402.0,"StockCode":1.10,"Quantity":6.0,"CustomerID":9007199254740993.0,"UnitPrice":1e-2}',
    b'{"country":"lower","Sender":{"Country":"nested","tags":[1,{"a":2}]},"Quantity":"six","UnitPrice":null}',
    b'{"\\u0043ountry":"escaped name","Quantity":-0}',
    *[
        b"{}",
        b"[]",
        b"[{}]",
        b"null",
        b"6",
        b'"text"',
        b"plain text",
        b"",
        b" ",
        None,
        b'{"Country":"\xff"}',
    ],
    *[
        b'{"Quantity":6',
        b'{"Quantity":',
        b'{"Country":"cut',
        b'{"a":[1',
        b'{"Quantity":6,}',
        b'{"Quantity":06}',
    ],
    *[
        b"{} trailing",
        b"{}{}",
        b"{},{}",
        b"{}]",
        b"{}}",
        b"{},",
        b"{'Quantity':6}",
        b"{Quantity:6}",
        b"{1:2}",
    ],
    *[
        b'{"UnitPrice":NaN,"Quantity":1}',
        b'{"Country":"\\x","Quantity":1}',
        b'{"Country":"a\nb"}',
        b'{"a":tru}',
    ],
    *[
        b'{"InvoiceNo":"1"}],"closed":true} junk',
        b'{},{"seal":""}]} junk',
        b'{}],"bodies":[{},{}',
        b'{}],"other":[1',
    ],
    b'{"InvoiceNo":"1","seal":{"own":"field"}}',
]


@pytest.mark.parametrize("source", ["generated", "odd"])
def test_decoding_matches_python_json_parser(spark, medium_data, tmp_path, source):
    messages = [
        {"msg_partition": 0, "msg_offset": offset, "msg_value": value}
        for offset, value in enumerate(EDGE_CASE_MESSAGES)
    ]
    data_dir = (
        medium_data
        if source == "generated"
        else builders.write_tables(tmp_path, invoice_messages=messages)
    )
    expected = []
    for message in brute_force.table(data_dir, "invoice_messages"):
        line = brute_force.parse_message(message["msg_value"])
        expected.append(
            (
                message["msg_partition"],
                message["msg_offset"],
                line is None,
                *(line or [None] * 8),
            )
        )
    assert_same_rows(
        rows(decode_sales_messages(spark, data_dir)),
        brute_force.decimals_to_floats(expected),
    )


def test_kafka_timestamps_are_converted_to_invoice_time_zone(spark):
    timestamp = "TIMESTAMP '2024-07-01 12:00:00.25Z' AS timestamp"
    records = spark.sql(
        f"SELECT 5L AS offset, 2 AS partition, {timestamp}, X'31' AS key, X'7B7D' AS value"
    )
    messages = from_kafka(records, "Europe/London")
    assert messages.dtypes == list(MESSAGE_TYPES.items())
    assert rows(messages) == [
        (5, 2, datetime(2024, 7, 1, 13, 0, 0, 250000), b"1", b"{}")
    ]
