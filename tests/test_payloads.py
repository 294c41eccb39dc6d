"""Tests for JSON parsing, using Python's parser as the reference. The corrupted payloads are synthetic."""

import json
import math

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from ordertide.functions.payloads import is_json, string_field
from ordertide.operators.bronze import parse_orders, parse_raw_orders, to_raw_bronze
from ordertide.operators.validation import validate_messages
from ordertide.reports.topic import schema_drift
from ordertide.schemas import MESSAGE_SCHEMA, ORDER_SCHEMA, ORDER_FIELDS
from tests.builders import make_df, make_message, make_order, collect_dicts, values

EDGE_CASE_PAYLOADS = [
    "",
    " ",
    "null",
    "true",
    "-0.5e3",
    '"text"',
    "[]",
    '[{"order_id": "a"}]',
    "{}",
    ' \n{\t"order_id" :\r\n"a" } ',
    '{"order_id": "a"} junk',
    '{"order_id": "a"}{"order_id": "b"}',
    '{"order_id": "a"}, "more": {"order_id": "b"}',
    '{"order_id": "a"}}',
    '{"order_id": "a"},"__end_of_payload__":null} junk',
    '{"order_id": 1e999, "price": -1e999, "region": "1.5"}',
    '{"order_id": "a",}',
    "{'order_id': 'a'}",
    '{order_id: "a"}',
    '{"order_id": "a", "price": NaN}',
    '{"order_id": "a", "price": 01}',
    '{"order_id": "a", "price": "NaN", "quantity": "", "latitude": "Infinity"}',
    '{"order_id": "a", "price": "5", "region": "north"',
    '{"order_id": "a", "price": {"x": [1, }, "region": "north"}',
    '{"order_id": "a\\q", "region": "north"}',
    '{"order_id": "a", "unknown": "\\q"}',
    '{"order_id": "line\nbreak"}',
    '{"order_id": "a", "order_id": "b", "quantity": 1, "quantity": 2}',
    '{"order_id": "a", "unknown": {"twice": 1, "twice": 2}}',
    '{"order_id": "a", "quantity": 2147483648, "price": 123456789012345678901234567890, "region": "north"}',
    '{"order_id": "a", "quantity": -2147483648, "Region": "north"}',
    '{"order\\u005fid": " \\" \\u0022 \\\\", "a\\u0022 b": 1}',
    r'{"a\\u0022 b": 1, "a\\\u0022 b": 2}',
    r'{"order_id": "half a pair: \ud83d", "category": ["\ude00"], "\ud83d": 1}',
]
JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
}

json_scalars = (
    st.none()
    | st.booleans()
    | st.integers(-(2**33), 2**33)
    | st.floats(-1e6, 1e6)
    | st.text(max_size=6)
)
json_values = st.recursive(
    json_scalars,
    lambda inner: st.lists(inner) | st.dictionaries(st.text(), inner),
    max_leaves=3,
)
json_objects = st.dictionaries(
    st.sampled_from(ORDER_FIELDS) | st.text(max_size=3), json_values, max_size=6
)
serialized_json = st.builds(
    json.dumps,
    json_objects | json_values,
    indent=st.sampled_from([None, 1]),
    ensure_ascii=st.booleans(),
)
corrupted_json = st.builds(
    lambda text, index: text[:index] + text[index + 1 :],
    serialized_json,
    st.integers(0, 40),
)


def generate_payloads():
    """Collect edge-case and generated payloads up front so Spark can process them in a single job."""
    payloads = []

    @settings(
        max_examples=400,
        derandomize=True,
        phases=[Phase.generate],
        suppress_health_check=list(HealthCheck),
    )
    @given(serialized_json | corrupted_json)
    def collect_payload(payload):
        payloads.append(payload)

    collect_payload()
    return EDGE_CASE_PAYLOADS + payloads


def parse_json_strict(text):
    """Return the parsed value in a one-element list, or an empty list if the text is not valid JSON."""
    try:
        return [json.loads(text, parse_constant=int)]
    except ValueError:
        return []


def replace_lone_surrogates(value):
    """Replace unpaired surrogates with question marks, since UTF-8 cannot encode them."""
    return json.loads(json.dumps(value, ensure_ascii=False).encode(errors="replace"))


def parse_json_object(text):
    return next(
        (
            replace_lone_surrogates(value)
            for value in parse_json_strict(text)
            if isinstance(value, dict)
        ),
        {},
    )


def create_messages_df(spark, payloads):
    encoded = (
        payload.encode() if isinstance(payload, str) else payload
        for payload in payloads
    )
    return make_df(
        spark,
        MESSAGE_SCHEMA,
        [make_message(offset, payload) for offset, payload in enumerate(encoded)],
    )


def test_is_json_requires_exactly_one_standard_json_value(spark):
    payloads = generate_payloads()
    payloads_df = make_df(spark, "text string", [(text,) for text in payloads])
    result_df = payloads_df.withColumns(
        {"valid": is_json(col("text")), "id": string_field(col("text"), "order_id")}
    )
    for row in collect_dicts(result_df):
        order_id = parse_json_object(row["text"]).get("order_id")
        assert row["valid"] == bool(parse_json_strict(row["text"])), row
        assert row["id"] == (order_id if isinstance(order_id, str) else None), row


def test_parse_orders_enforces_field_types(spark):
    payloads = generate_payloads()
    for row in collect_dicts(parse_orders(create_messages_df(spark, payloads))):
        text = payloads[row["ingest_seq"]["msg_offset"]]
        for field in ORDER_SCHEMA:
            source_value = parse_json_object(text).get(field.name)
            actual = row[field.name]
            match field.dataType.simpleString():
                case "string" if source_value is None or isinstance(source_value, str):
                    assert actual == source_value, text
                case "string":
                    assert (
                        replace_lone_surrogates(json.loads(actual)) == source_value
                    ), text
                case "double":
                    assert actual == (
                        float(source_value)
                        if type(source_value) in (int, float)
                        else None
                    ), text
                case "int":
                    assert actual == (
                        source_value
                        if type(source_value) is int
                        and -(2**31) <= source_value < 2**31
                        else None
                    ), text


def test_schema_drift_counts_duplicate_fields_once_using_last_value(spark):
    payloads = generate_payloads()
    source_fields = [
        (name, JSON_TYPES.get(type(value), "null"))
        for text in payloads
        for name, value in parse_json_object(text).items()
    ]
    actual = values(
        schema_drift(create_messages_df(spark, payloads)),
        "field_name",
        "json_type",
        "message_count",
    )
    assert actual == sorted(
        (*field, source_fields.count(field)) for field in set(source_fields)
    )


def test_raw_bronze_accepts_quoted_numbers_and_nested_geography(spark):
    cases = [
        ({"price": "12.5", "quantity": "2"}, (12.5, 2, "north")),
        ({"price": 1e21, "quantity": 2.0}, (1e21, 2, "north")),
        ({"price": "-3", "quantity": "2.0"}, (-3.0, 2, "north")),
        ({"price": "1e3", "quantity": 1.5}, (None, None, "north")),
        ({"price": " 1", "quantity": 2**31}, (None, None, "north")),
        ({"price": True, "quantity": [1]}, (None, None, "north")),
        ({"price": "NaN", "quantity": ""}, (None, None, "north")),
        ({"region": None, "location": {"region": "south"}}, (100.0, 1, "south")),
        (
            {"region": None, "location": {"latitude": "x", "region": "south"}},
            (100.0, 1, "south"),
        ),
        ({"location": {"region": "south"}}, (100.0, 1, "north")),
        ({"region": None, "location": "south"}, (100.0, 1, None)),
        ({"region": None, "location": [{"region": "south"}]}, (100.0, 1, None)),
    ]
    messages_df = create_messages_df(
        spark, [make_order("a", **overrides) for overrides, _ in cases]
    )
    actual = values(
        parse_raw_orders(to_raw_bronze(messages_df)),
        "ingest_seq.msg_offset",
        "price",
        "quantity",
        "region",
    )
    assert [row[1:] for row in actual] == [expected for _, expected in cases]


def test_raw_bronze_rejects_malformed_json_in_nested_geography(spark):
    valid_payload = json.dumps(make_order("a", location={"region": "x"}))
    malformed = [
        valid_payload.replace('"x"', '{"x"'),
        valid_payload.replace('{"region"', '{]"region"'),
    ]
    assert (
        values(
            parse_raw_orders(to_raw_bronze(create_messages_df(spark, malformed))),
            "order_id",
            "region",
        )
        == [(None, None)] * 2
    )


def test_message_validation_reports_first_failed_check(spark):
    cases = [
        (make_order("a", unknown=[1]), (None, None)),
        (make_order("", price=None, quantity=None, region=""), (None, None)),
        (None, ("empty", None)),
        (b"", ("empty", None)),
        (b" ", ("malformed", None)),
        (b'{"order_id": "\xff"}', ("malformed", None)),
        (make_order("a", price=math.nan), ("malformed", None)),
        (b"null", ("not_object", None)),
        ([make_order("a")], ("not_object", None)),
        (
            make_order(None, quantity="2", price="5", category=7),
            ("wrong_type", "category,price,quantity"),
        ),
        (
            make_order("a", quantity=2.0, latitude=False),
            ("wrong_type", "latitude,quantity"),
        ),
        (make_order("a", quantity=2**31), ("wrong_type", "quantity")),
        (make_order(None, timestamp=None), ("no_order_id", None)),
        (
            make_order("a", timestamp="2024-02-30T00:00:00Z", region=None),
            ("bad_timestamp", None),
        ),
        (make_order("a", city_province=None), ("no_geography", None)),
    ]
    validated_df = validate_messages(
        create_messages_df(spark, [payload for payload, _ in cases])
    )
    actual = values(validated_df, "msg_offset", "reason", "bad_fields")
    assert [row[1:] for row in actual] == [expected for _, expected in cases]


def test_number_in_string_field_is_preserved_verbatim(spark):
    ids = [
        "1738310709.123",
        "1e999",
        "-1E-2",
        "1.50",
        "0.12345678901234567890123",
        "0.12345678901234567890124",
        "17",
    ]
    payloads = [
        f'{{"x": "\\" 1.5", "order_id": {order_id}, "category": "2.50", "price": 2.50}}'
        for order_id in ids
    ]
    actual = values(
        parse_orders(create_messages_df(spark, payloads)),
        "ingest_seq.msg_offset",
        "order_id",
        "category",
        "price",
    )
    assert [row[1:] for row in actual] == [(order_id, "2.50", 2.5) for order_id in ids]


def test_parser_limits_on_number_length_and_nesting_depth(spark):
    valid_payload = json.dumps(make_order("a", price=0, extra=None))
    within_limits = [
        valid_payload.replace('"price": 0', '"price": 1e999'),
        valid_payload.replace("null", "9" * 999),
    ]
    over_limits = [
        valid_payload.replace("null", "9" * 1100),
        valid_payload.replace("null", "[" * 1100 + "]" * 1100),
    ]
    reasons = values(
        validate_messages(create_messages_df(spark, within_limits + over_limits)),
        "msg_offset",
        "reason",
    )
    assert [reason for _, reason in reasons] == [None, None, "malformed", "malformed"]
