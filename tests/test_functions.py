"""Test edge cases of column functions and strict JSON parsing."""

from datetime import datetime

import pytest

from tests.compare import rows
from tests.odd_tables import create_df
from tillwind.operators.documents import parse_json_column

DST_GAP_TIMESTAMP = datetime(2023, 3, 12, 2, 30)


def test_parse_json_column_requires_single_complete_object(spark):
    valid_cases = {
        '{"a":1}': 1,
        ' {\n"\\u0061" : 2, "b":[{"a":3}]}\n': 2,
        "{}": None,
        '{"a":null}': None,
    }
    valid_cases |= {
        '{"_seal":"x","_sealed":1,"_corrupt":2,"a":4}': 4,
        '{"a":10000000000}': None,
        '{"a":{"b":1}}': None,
    }
    # Synthetic inputs, deliberately malformed for this test.
    malformed_bodies = [
        None,
        "",
        "null",
        "1",
        '"a"',
        "[]",
        '[{"a":1}]',
        '{"a":1',
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
        '{"a":1}}',
        '{"a":1}]}',
        "{'a':1}",
        '{"a":1,}',
        '{"b":NaN}',
        '{"b":tru,"a":1}',
        '{"b":01}',
        '{"b":"\n"}',
        '{"a":1e99',
        '{"a":1e99},{}',
        '{}],"b":[{}',
        '{"a":1e99}],"b":[{}',
    ]
    bodies_df = create_df(
        spark, [(body,) for body in [*valid_cases, *malformed_bodies]], "body string"
    )
    parsed_df = parse_json_column(bodies_df, "body", "a int")
    assert parsed_df.count() == len(valid_cases) + len(malformed_bodies)
    assert (
        dict(
            rows(parsed_df.filter("document IS NOT NULL").select("body", "document.a"))
        )
        == valid_cases
    )
