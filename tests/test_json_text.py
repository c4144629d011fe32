"""Check the strict JSON functions against Python's JSON parser. Malformed inputs are synthetic."""

import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hoplake.functions import json_text
from hoplake.schema import RECORD_FIELDS, text_columns
from tests.rows import create_df

NON_OBJECT_TEXTS = [
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[]",
    '[{"id":"a"}]',
    "<html></html>",
    "{'id':'a'}",
    '{"id":"a"',
    '{"id":"a",}',
    '{"id":"a"} trailing',
    '{"id":"a"}{"id":"b"}',
    '{"id":"a"},{"id":"b"}',
    '{"id":"a"}]}',
    '{"id":NaN}',
    '{"id":007}',
    '{"id":1.}',
    "{1:2}",
    '{"id":"raw\ttab"}',
    '{"other":"\\q"}',
]

json_values = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(-1e300, 1e300) | st.text(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(), children, max_size=3),
    max_leaves=8,
)


def evaluate(spark, column_fn, texts):
    df = create_df(spark, [{"text": text} for text in texts], text_columns("text"))
    return [value for (value,) in df.select(column_fn(F.col("text"))).collect()]


def id_and_name(text):
    return json_text.parse_object(text, ["id", "name"])


def id_and_name_among_all(text):
    return json_text.parse_object(text, RECORD_FIELDS).dropFields(*RECORD_FIELDS[2:])


def member_kinds(text):
    return json_text.shape_members(json_text.object_shape(text))


def strictly(text):
    try:
        return json.loads(text, parse_constant=int)
    except ValueError:
        return None


def test_rejects_input_that_is_not_a_single_object(spark):
    assert not any(evaluate(spark, json_text.is_object, NON_OBJECT_TEXTS))
    assert evaluate(spark, id_and_name, NON_OBJECT_TEXTS) == [None] * len(
        NON_OBJECT_TEXTS
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("{}", (None, None)),
        (' {"name" : "b",\n"id":"a"} ', ("a", "b")),
        ('{"ID":"a","nested":{"id":"b"}}', (None, None)),
        ('{"id":"a","id":"b","name":"c","name":null}', ("b", None)),
        ('{"id":1.50,"name":-0}', ("1.50", "-0")),
        ('{"id"\t:\n1.50}', ("1.50", None)),
        ('{"id":-0}', ("-0", None)),
        (
            '{"id":1E+400,"name":0.00001234567890123456789}',
            ("1E+400", "0.00001234567890123456789"),
        ),
        ('{"id":true,"name":{"a":[1.10,"2"]}}', ("true", '{"a":[1.10,"2"]}')),
        ('{"id":"\\":1.50,","name":"\\u00e9\\\\"}', ('":1.50,', "é\\")),
    ],
)
@pytest.mark.parametrize("decode", [id_and_name, id_and_name_among_all])
def test_fields_match_exact_keys_and_preserve_value_text(spark, decode, text, expected):
    assert evaluate(spark, decode, [text]) == [expected]


def test_validation_matches_python_on_fuzzed_input(spark):
    rng = random.Random(1)
    valid_texts = [
        '{"id":"a\\"b","n":-1.50e3,"t":[true,{"x":null}]}',
        '[{"id":1.0},{"a":"[,"}, {}]',
    ]
    texts = []
    for _ in range(6000):
        chars = list(rng.choice(valid_texts))
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(chars) + 1)
            chars[index : index + rng.randint(0, 1)] = rng.choice(
                ["", *'{}[]",:\\0-.e \t']
            )
        texts.append("".join(chars))
    values = list(map(strictly, texts))

    def get_page_length(value):
        is_page = isinstance(value, list) and all(
            isinstance(item, dict) for item in value
        )
        return len(value) if is_page else None

    def count_parsed_objects(text):
        return F.array_size(json_text.parse_objects(text, ["id"]))

    is_object = [isinstance(value, dict) for value in values]
    assert evaluate(spark, json_text.is_object, texts) == is_object
    for decode in (id_and_name, id_and_name_among_all, json_text.object_shape):
        assert [
            parsed is not None for parsed in evaluate(spark, decode, texts)
        ] == is_object
    assert evaluate(spark, json_text.count_objects, texts) == list(
        map(get_page_length, values)
    )
    assert evaluate(spark, count_parsed_objects, texts) == list(
        map(get_page_length, values)
    )


@settings(max_examples=40, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.dictionaries(st.text(), json_values, max_size=4), max_size=5),
    st.booleans(),
)
def test_split_objects_preserves_all_values(spark, records, ensure_ascii):
    page = json.dumps(records, ensure_ascii=ensure_ascii, indent=1)
    (lines,) = evaluate(spark, json_text.split_objects, [page])
    assert list(map(json.loads, lines)) == records
    assert not any("\n" in text for text in lines)


@pytest.mark.parametrize(
    "elements",
    [
        [],
        ["{}", "{}"],
        ['{ "id" : "\\u00e9", "n":1.50 }', '{"tags":[[],{}]}'],
        ['{"name":"},{","n":1.50}', '{"parts":[{"a":1e3},{"b":-0}]}'],
    ],
    ids=["none", "empty", "plain", "with false gaps"],
)
def test_split_objects_returns_elements_verbatim(spark, elements):
    pages = [f" [{separator.join(elements)}]\n" for separator in (",", "\r\n,\t ")]
    assert evaluate(spark, json_text.split_objects, pages) == [elements, elements]


def test_parse_objects_preserves_numeric_literals(spark):
    def parse_ids(text):
        return json_text.parse_objects(text, ["id"])["id"]

    literals = ["1.50", "-0", "1e999", "7", "[1.0e1]"]
    assert evaluate(spark, parse_ids, [f'[{{"id":{x}}}]' for x in literals]) == [
        [x] for x in literals
    ]


def test_decodes_escaped_quotes_in_keys(spark):
    texts = ['{"a\\" ":"\\\\"}', '{"a\\u0022 ":""}']
    assert evaluate(spark, member_kinds, texts) == [[('a" ', "string")]] * 2


def test_parses_large_documents_without_truncation(spark):
    name = 'quote " and \\ ' * 100_000
    text = json.dumps({"name": name, "tags": ["t"] * 100_000, "id": 2.5})
    assert evaluate(spark, id_and_name, [text]) == [("2.5", name)]
    assert len(evaluate(spark, member_kinds, [text])[0]) == 3


def test_type_detection_distinguishes_quoted_from_unquoted_values(spark):
    text = '{"a":"true","b":true,"c":"1","d":1e999,"e":"{}","f":{},"g":[],"h":1,"h":null,"":false}'
    (members,) = evaluate(spark, member_kinds, [text])
    assert sorted(members) == [
        ("", "boolean"),
        ("a", "string"),
        ("b", "boolean"),
        ("c", "string"),
        ("d", "number"),
        ("e", "string"),
        ("f", "object"),
        ("g", "array"),
        ("h", "null"),
    ]
