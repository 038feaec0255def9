"""Compare saved searches with a brute-force evaluation. The malformed filters are synthetic."""

import json
import re

import pytest

from offerlens.operators import normalize, search
from offerlens.schema import SEARCH_SPEC_SCHEMA
from offerlens.sources.dataset import Dataset
from tests.builders import make_df, records, collect_tuples

MALFORMED_SPECS = ["{", "[1]", '{"gpus": {"gte": NaN}}']
CLAUSES = [
    *[True, 1, 1.0, "1", 470, 2**53, 2**53 + 1, 10**30, None, [1], {}],
    *[
        {"gte": 1},
        {"gte": "1"},
        {"gte": True},
        {"gte": -0.7, "in": [0, 7, "0", None, [1]]},
    ],
    *[{"in": []}, {"in": "1"}, {"near": 1}, {"eq": {"id": 3}}, {"like": 1}],
    *[
        {"like": pattern}
        for pattern in ("%", "_", "korvel%", "Korvel K_70", '%"\\hi%', "_ _")
    ],
]


def is_comparable(value, operand):
    types = [float if type(x) is int else type(x) for x in (value, operand)]
    return types[0] is types[1] and types[0] in (bool, float, str)


def holds(value, operator, operand):
    if operator == "in":
        return isinstance(operand, list) and any(
            holds(value, "eq", item) for item in operand
        )
    if not is_comparable(value, operand):
        return False
    if operator == "like" and isinstance(value, str):
        pattern = "".join(
            {"%": ".*", "_": "."}.get(char, re.escape(char)) for char in operand
        )
        return bool(re.fullmatch(pattern, value, re.DOTALL))
    if isinstance(value, float):
        operand = float(operand)
    if operator == "gte":
        return not isinstance(value, bool | str) and value >= operand
    return operator == "eq" and value == operand


def brute_force_search(payloads_df, clauses_by_spec):
    json_by_id = dict(collect_tuples(payloads_df, "payload_id", "offer"))
    for normalized in records(
        normalize.normalize_offers(payloads_df, ["type", "verified"])
    ):
        offer = json.loads(json_by_id[normalized["payload_id"]])
        offer |= {"type": normalized["type"], "verified": normalized["verified"] == 1}
        if offer.get("external") is None:
            offer["external"] = False
        for spec_id, clauses in clauses_by_spec.items():
            if all(
                offer.get(field) is not None
                and all(holds(offer[field], *op) for op in ops.items())
                for field, ops in clauses.items()
            ):
                yield spec_id, normalized["payload_id"]


def assert_matches_brute_force(payloads_df, specs_df):
    clauses_by_spec = {
        spec.spec_id: search.Search.from_spec(spec).clauses()
        for spec in specs_df.collect()
    }
    expected = sorted(brute_force_search(payloads_df, clauses_by_spec))
    assert expected
    assert (
        sorted(collect_tuples(search.run_saved_searches(payloads_df, specs_df)))
        == expected
    )


def test_default_clauses_and_extra_filter_overrides():
    assert search.Search(rented=True, rentable=None).clauses() == {
        "rented": {"eq": True},
        "external": {"eq": False},
        "type": {"eq": "on-demand"},
    }
    custom_search = search.Search(
        include_unverified=False, extra_filters={"type": {}, "rented": "x"}
    )
    assert custom_search.clauses() == {
        "rented": {"eq": "x"},
        "rentable": {"eq": True},
        "verified": {"eq": True},
        "external": {"eq": False},
        "type": {},
    }


def test_sample_searches(spark, sample_folder):
    dataset = Dataset(spark, sample_folder)
    assert_matches_brute_force(dataset.payloads(), dataset.search_specs())


def test_edge_case_clauses_and_offers_across_multiple_scans(
    spark, odd_folder, monkeypatch
):
    monkeypatch.setattr(search, "SEARCHES_PER_SCAN", 30)
    permissive_filters = {"rented": {}, "external": {}, "type": {}}
    filters = [
        json.dumps(permissive_filters | {key: clause})
        for key in ("gpus", "odd key")
        for clause in CLAUSES
    ]
    specs = [{"spec_id": n, "extra_filters": text} for n, text in enumerate(filters)]
    assert_matches_brute_force(
        Dataset(spark, odd_folder).payloads(), make_df(spark, specs, SEARCH_SPEC_SCHEMA)
    )


@pytest.mark.parametrize("text", [None, "", *MALFORMED_SPECS])
def test_malformed_filters_are_ignored_with_warning(spark, caplog, text):
    spec = make_df(
        spark, [{"spec_id": 9, "extra_filters": text}], SEARCH_SPEC_SCHEMA
    ).first()
    assert search.Search.from_spec(spec) == search.Search(rentable=None)
    assert ("Search 9" in caplog.text) == (text in MALFORMED_SPECS)


def test_single_search_returns_full_payloads(spark, sample_folder):
    payloads_df = Dataset(spark, sample_folder).payloads()
    default_search = search.Search()
    matched_df = search.search_offers(payloads_df, default_search)
    assert matched_df.columns == payloads_df.columns
    assert matched_df.count() == len(
        list(brute_force_search(payloads_df, {0: default_search.clauses()}))
    )
