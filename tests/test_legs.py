"""Filtering swaps and reading their routes. The broken documents here are made up for the tests."""

import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from routelens.functions.routes import classify_request_error
from routelens.operators.legs import (
    SwapFilter,
    lenient_swap_legs,
    swap_legs,
    with_route,
)
from tests.comparing import assert_rows_equal
from tests.samples import (
    Swap,
    make_request,
    swaps,
    make_linear_request,
    make_request_with_dexes,
)

VALID_REQUEST = make_request_with_dexes('[{"dex":"A","weight":1}]')

# Each case is (request, expected error, venues from strict parsing, venues from lenient parsing).
REQUESTS = [
    (VALID_REQUEST, None, "A", "A"),
    (f" \n{VALID_REQUEST}\t", None, "A", "A"),
    (None, None, "", ""),
    ("null", None, "", ""),
    ("{}", None, "", ""),
    ('{"swapInfo":null}', None, "", ""),
    (
        '{"swapInfo":{"routePlans":[null,{},{"subRouters":[null,{"dexes":null}]}]}}',
        None,
        "",
        "",
    ),
    (
        make_request_with_dexes('[null,{},{"dex":null},{"Dex":"X"},{"dex":"B"}]'),
        None,
        "B",
        "B",
    ),
    (make_request_with_dexes('[{"dex":"X","dex":"B"}]'), None, "B", "B"),
    (make_request_with_dexes('[{"dex":"X","dex":null}]'), None, "", ""),
    (make_request_with_dexes('7,"dexes":[{"dex":"B"}]'), None, "B", "B"),
    ('{"rejected":"x","closed":false,' + VALID_REQUEST[1:], None, "A", "A"),
    ("", "invalid_json", "", ""),
    ("no route", "invalid_json", "", ""),
    (VALID_REQUEST[:-1], "invalid_json", "", ""),
    (VALID_REQUEST + "}", "invalid_json", "", ""),
    (VALID_REQUEST + "]}", "invalid_json", "", ""),
    (VALID_REQUEST + '],"x":[1', "invalid_json", "", ""),
    (VALID_REQUEST + '],"closed":true} junk', "invalid_json", "", ""),
    ('1],"content":[' + VALID_REQUEST, "invalid_json", "", ""),
    (VALID_REQUEST + '],"x":[]}} junk', "invalid_json", "", ""),
    (VALID_REQUEST + ']},"x":{"y":[1', "invalid_json", "", ""),
    ('null]},"members":{"x":[' + VALID_REQUEST, "invalid_json", "", ""),
    (VALID_REQUEST + VALID_REQUEST, "invalid_json", "", ""),
    (f"{VALID_REQUEST},{VALID_REQUEST}", "invalid_json", "", ""),
    (VALID_REQUEST.replace('"', "'"), "invalid_json", "", ""),
    (make_request_with_dexes('[{"dex":"A"},]'), "invalid_json", "", ""),
    (make_request_with_dexes('[{"dex":"A","weight":NaN}]'), "invalid_json", "", ""),
    (make_request_with_dexes('[{"dex":"A","fee":01}]'), "invalid_json", "", ""),
    (make_request_with_dexes('[{"dex":"A","note":"\t"}]'), "invalid_json", "", ""),
    ("7", "wrong_shape", "", ""),
    (f"[{VALID_REQUEST}]", "wrong_shape", "", ""),
    (json.dumps(VALID_REQUEST), "wrong_shape", "", ""),
    ('{"swapInfo":""}', "wrong_shape", "", ""),
    (make_request_with_dexes("true"), "wrong_shape", "", ""),
    (make_request_with_dexes('[{"dex":"A"}],"dexes":7'), "wrong_shape", "", ""),
    (
        make_request_with_dexes('[{"dex":"A"},"end",[{"dex":"X"}]]'),
        "wrong_shape",
        "",
        "A",
    ),
    (
        make_request_with_dexes('{"d0":{"dex":"A"},"d1":{"dex":"B"},"n":2}'),
        "wrong_shape",
        "",
        "AB",
    ),
    (
        '{"swapInfo":{"routePlans":{"p":{"subRouters":{"s":{"dexes":[{"dex":7}]}}}}}}',
        "wrong_shape",
        "",
        "7",
    ),
]


@pytest.fixture
def odd_swaps(spark):
    return swaps(
        spark, [Swap(request=case[0], file_id=i) for i, case in enumerate(REQUESTS)]
    )


def test_classifies_request_errors(odd_swaps):
    assert_rows_equal(
        odd_swaps.select("request", classify_request_error("request")),
        [case[:2] for case in REQUESTS],
    )


@pytest.mark.parametrize(
    ("read_legs", "expected_at"), [(swap_legs, 2), (lenient_swap_legs, 3)]
)
def test_extracts_legs_from_irregular_requests(odd_swaps, read_legs, expected_at):
    expected = [
        (i, venue) for i, case in enumerate(REQUESTS) for venue in case[expected_at]
    ]
    assert_rows_equal(read_legs(odd_swaps).select("file_id", "dex_name"), expected)


def test_nested_routes_match_exploded_legs(odd_swaps):
    expected = [(i, list(case[2])) for i, case in enumerate(REQUESTS)]
    assert_rows_equal(with_route(odd_swaps).select("file_id", "venues"), expected)


def test_positions_count_null_elements(spark):
    request = '{"swapInfo":{"routePlans":[null,{"subRouters":[{},null,{"dexes":[null,{},{},{"dex":"A"}]}]}]}}'
    legs_df = swap_legs(swaps(spark, [Swap(request=request)]))
    assert_rows_equal(
        legs_df.select("plan_no", "sub_router_no", "entry_no"), [(2, 3, 4)]
    )


def test_parses_weights(spark):
    expected_weights = {
        "60": 60,
        '"60"': 60,
        "33.7": 34,
        "10.5": 10,
        "11.5": 12,
        "-10.5": -10,
        '"2.5"': 2,
        "1e2": 100,
        "2147483647": 2147483647,
        "-2147483648": -2147483648,
        "2147483648": None,
        "2147483647.5": None,
        "1e999": None,
        "null": None,
        "true": None,
        '""': None,
        '"x"': None,
        '"1d"': None,
        '"NaN"': None,
        '"0x10"': None,
        "[1]": None,
    }
    entries = ",".join(
        f'{{"dex":"A","weight":{raw_weight}}}' for raw_weight in expected_weights
    )
    legs_df = swap_legs(
        swaps(spark, [Swap(request=make_request_with_dexes(f"[{entries}]"))])
    )
    assert_rows_equal(
        legs_df.select("entry_no", "weight"), enumerate(expected_weights.values(), 1)
    )


def test_strips_only_double_quotes_from_venue_names(spark):
    names = ['"A"', " a ", "O'V, \\x", "霧舟🪶", "", 7, True]
    legs_df = swap_legs(swaps(spark, [Swap(request=make_linear_request(*names))]))
    assert_rows_equal(
        legs_df.select("dex_name"),
        [("A",), (" a ",), ("O'V, \\x",), ("霧舟🪶",), ("",), ("7",), ("true",)],
    )


def test_strict_and_lenient_parsers_agree_on_numeric_venue_names(spark):
    entries = ",".join(
        f'{{"dex":{dex}}}'
        for dex in ("7", "7.0", "-7.50", "1e2", "0.25", "1" * 25, '"7.00"', "true")
    )
    valid_swap, malformed_swap = (
        Swap(request=make_request_with_dexes(f"[{entries}{suffix}]"))
        for suffix in ("", ',"stray"')
    )
    strict_names = (
        swap_legs(swaps(spark, [valid_swap])).select("entry_no", "dex_name").collect()
    )
    assert_rows_equal(
        lenient_swap_legs(swaps(spark, [malformed_swap])).select(
            "entry_no", "dex_name"
        ),
        strict_names,
    )


def test_json_validation_matches_stdlib_on_fuzzed_requests(spark):
    def is_json(text):
        try:
            json.loads(text)
        except ValueError:
            return False
        return True

    rng, fuzzed_requests = random.Random(7), set()
    fragments = [
        *'[]{}",: 1\\',
        "",
        "null",
        '],"x":[',
        ']},"members":{"x":[',
        "]}}",
        '"dex":',
        VALID_REQUEST,
    ]
    while len(fuzzed_requests) < 4000:
        text = VALID_REQUEST
        for _ in range(rng.randint(1, 3)):
            offset = rng.choice([0, len(text), rng.randrange(len(text))])
            text = (
                text[:offset]
                + rng.choice(fragments)
                + text[offset + rng.randint(0, 2) :]
            )
        fuzzed_requests.add(text)
    results = (
        swaps(spark, [Swap(request=text) for text in fuzzed_requests])
        .select("request", classify_request_error("request"))
        .collect()
    )
    assert {text for text, error in results if error != "invalid_json"} == set(
        filter(is_json, fuzzed_requests)
    )


def test_long_routes_are_not_truncated(spark):
    request = make_request([[(f"venue {i}", 1) for i in range(5000)]])
    assert swap_legs(swaps(spark, [Swap(request=request)])).count() == 5000


@pytest.mark.parametrize(
    ("swap_filter", "kept"),
    [
        (SwapFilter(["bsc", "bsc"], ["T0"]), [0, 1]),
        (SwapFilter(["bsc"]), [0, 1, 2, 3, 4]),
        (SwapFilter([], ["T0"]), []),
    ],
)
def test_swap_filter(spark, swap_filter, kept):
    rows = [
        Swap(),
        Swap(input_token="t0", output_token="T0 "),
        Swap(input_token="T0"),
        Swap(output_token="T0"),
        Swap(output_token=None),
        Swap(chain_id="BSC"),
        Swap(request=None),
    ]
    swaps_df = swaps(spark, [row._replace(file_id=i) for i, row in enumerate(rows)])
    assert_rows_equal(
        swap_filter.apply(swaps_df).select("file_id"), [(file_id,) for file_id in kept]
    )


def _mostly_valid(valid_strategy):
    invalid_strategy = st.sampled_from([None, None, None, 7, "text", {}, []])
    return st.integers(0, 9).flatmap(
        lambda n: invalid_strategy if n == 9 else valid_strategy
    )


def _object_with_list(key, element):
    return _mostly_valid(
        st.fixed_dictionaries(
            {key: _mostly_valid(st.lists(element, min_size=1, max_size=2))}
        )
    )


_ENTRY_STRATEGY = _mostly_valid(
    st.fixed_dictionaries({"dex": st.none() | st.text(max_size=3)})
)
_SWAP_INFO_STRATEGY = _object_with_list(
    "routePlans",
    _object_with_list("subRouters", _object_with_list("dexes", _ENTRY_STRATEGY)),
)
_DOCUMENT_STRATEGY = st.fixed_dictionaries({"swapInfo": _SWAP_INFO_STRATEGY})


def _extract_venues(value, path):
    """Recursively extract venue names from a JSON value, raising TypeError on a schema mismatch."""
    if value is None:
        return []
    if not isinstance(value, dict):
        raise TypeError
    if not path:
        return [] if value.get("dex") is None else [value["dex"].replace('"', "")]
    children = value.get(path[0])
    if not isinstance(children, list | None):
        raise TypeError
    return [
        venue for child in children or [] for venue in _extract_venues(child, path[1:])
    ]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(_DOCUMENT_STRATEGY, min_size=25, max_size=25))
def test_parser_matches_reference_on_generated_documents(spark, documents):
    expected = []
    for i, document in enumerate(documents):
        try:
            venues = _extract_venues(
                document["swapInfo"], ["routePlans", "subRouters", "dexes"]
            )
        except TypeError:
            continue
        expected += [(i, venue) for venue in venues]
    rows = [
        Swap(request=json.dumps(document), file_id=i)
        for i, document in enumerate(documents)
    ]
    assert_rows_equal(
        swap_legs(swaps(spark, rows)).select("file_id", "dex_name"), expected
    )
