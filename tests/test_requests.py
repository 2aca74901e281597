import json
import shutil
from dataclasses import replace

import pytest

from tests.awkward import make_request_features
from tests.support import assert_same_table, make_input_df, collect_by_key, collect_rows
from tillwise.jobs import modelling
from tillwise.models import requests
from tillwise.models.bundle import Bundle
from tillwise.models.encoding import encode, fit_encoding
from tillwise.models.features import CHURN_FEATURES
from tillwise.sources.local import create_local_dataframe


@pytest.fixture(scope="module")
def saved(bundle, tmp_path_factory):
    bundle_dir = tmp_path_factory.mktemp("models") / "bundle"
    bundle.save(str(bundle_dir))
    return bundle_dir


def make_requests_df(spark, payloads):
    return make_input_df(
        spark,
        "scoring_requests",
        [
            (request_id, None, None, payload)
            for request_id, payload in enumerate(payloads)
        ],
    )


def make_request_json_without(*excluded: str, **overrides: object) -> str:
    return json.dumps(
        {
            name: value
            for name, value in make_request_features(**overrides).items()
            if name not in excluded
        }
    )


def test_reloaded_bundle_produces_same_scores(spark, sample, bundle, saved):
    reloaded = Bundle.load(spark, str(saved))
    assert_same_table(
        *[
            modelling.score_buyers(model_bundle, sample.features)
            for model_bundle in (reloaded, bundle)
        ]
    )
    assert_same_table(reloaded.encoding, bundle.encoding)


@pytest.mark.parametrize("part", ["metadata.json", "churn_trees"])
def test_loading_incomplete_bundle_raises(spark, saved, tmp_path, part):
    shutil.copytree(saved, tmp_path / "copy", ignore=shutil.ignore_patterns(part))
    with pytest.raises(FileNotFoundError, match=part):
        Bundle.load(spark, str(tmp_path / "copy"))


def test_request_validation_requires_value_model(spark, bundle):
    with pytest.raises(ValueError, match="value model"):
        requests.validate_requests(
            make_requests_df(spark, []), replace(bundle, value=None)
        )


def test_invalid_requests_are_rejected_individually(spark, bundle, warehouse):
    # Synthetic records, deliberately corrupted for this test.
    cases = [
        (make_request_json_without(note="extra"), "scored", None),
        (
            make_request_json_without(
                "rain_days_last90d", avg_inter_purchase_days=None
            ),
            "scored",
            None,
        ),
        (
            make_request_json_without(
                classification_1=None, classification_2="unseen", classification_3=3
            ),
            "scored",
            None,
        ),
        (
            make_request_json_without(lifetime_spend=1e300, total_trips=10**40),
            "scored",
            None,
        ),
        (
            make_request_json_without().replace(
                '"lifetime_spend": 2', '"lifetime_spend": 1e999'
            ),
            "scored",
            None,
        ),
        (
            make_request_json_without("F", "classification_7", f=1, M="bad"),
            "missing_feature",
            ["F", "classification_7"],
        ),
        (
            make_request_json_without(total_trips="3", M=True),
            "bad_value",
            ["total_trips", "M"],
        ),
        (
            make_request_json_without(avg_inter_purchase_days=[1]),
            "bad_value",
            ["avg_inter_purchase_days"],
        ),
        (
            make_request_json_without(rain_days_last90d=None),
            "bad_value",
            ["rain_days_last90d"],
        ),
        *[
            (payload, "malformed", [])
            for payload in (
                None,
                "",
                make_request_json_without()[:-1],
                f"[{make_request_json_without()}]",
                make_request_json_without(F=float("nan")),
            )
        ],
        *[
            (make_request_json_without() + suffix, "malformed", [])
            for suffix in ("}", "} junk", ',"x":1')
        ],
    ]
    requests_df = make_requests_df(spark, [payload for payload, _, _ in cases])
    results = collect_by_key(
        modelling.score_requests(bundle, requests_df.union(requests_df), warehouse),
        "request_id",
    )
    for request_id, (payload, status, offending_features) in enumerate(cases):
        assert (
            results[request_id]["status"],
            results[request_id]["offending_features"],
        ) == (status, offending_features), payload
        assert all(
            (results[request_id][column] is not None) == (status == "scored")
            for column in requests.RESULT_COLUMNS
        )
    assert modelling.score_requests(bundle, requests_df, warehouse).count() == len(
        cases
    )


def test_new_model_version_rescores_and_returns_only_incoming_requests(
    spark, bundle, warehouse
):
    requests_df = make_requests_df(
        spark, [make_request_json_without(), make_request_json_without()]
    )
    modelling.score_requests(bundle, requests_df, warehouse)
    new_bundle = replace(bundle, churn=replace(bundle.churn, version="newer"))
    for _ in range(2):
        scored_df = modelling.score_requests(
            new_bundle, requests_df.filter("request_id = 1"), warehouse
        )
    assert collect_rows(scored_df, "request_id", "model_version") == [(1, "newer")]
    assert collect_rows(warehouse.read(modelling.SCORED_REQUESTS), "request_id") == [
        (0,),
        (1,),
        (1,),
    ]


def test_request_scores_match_batch_scores_for_same_features(spark, sample, bundle):
    levels = {
        key: row["level_value"]
        for key, row in collect_by_key(bundle.encoding, "attribute", "code").items()
    }
    buyers = modelling.score_buyers(bundle, sample.features).collect()

    def to_request_json(buyer) -> str:
        features = {
            name: levels.get((name, buyer[name]), buyer[name])
            for name in CHURN_FEATURES
        }
        payload = {
            name: value
            for name, value in features.items()
            if not (name in bundle.defaults and value == 0)
        }
        return json.dumps(
            {
                requests.REQUEST_FIELD_NAMES.get(name, name): payload[name]
                for name in payload
            },
            default=float,
        )

    scored_df = requests.score(
        requests.validate_requests(
            make_requests_df(spark, map(to_request_json, buyers)), bundle
        ),
        bundle,
    )
    expected = [
        (request_id, buyer.churn_risk_score, buyer.clv_segment)
        for request_id, buyer in enumerate(buyers)
    ]
    assert (
        collect_rows(scored_df, "request_id", "churn_risk_score", "clv_segment")
        == expected
    )


def test_unseen_level_falls_back_to_unknown_or_first_level(spark):
    schema = "household_key long, x string, y string"
    train_df = create_local_dataframe(
        spark, [(1, "B", "Z"), (2, "B", "Z"), (3, "Unknown", "A")], schema
    )
    encoding_df = fit_encoding(train_df, train_df, ["x", "y"])
    unseen_df = create_local_dataframe(spark, [(9, "new", None)], schema)
    assert collect_rows(encode(unseen_df, encoding_df, "is_fallback", ["x", "y"])) == [
        (9, 1, 0)
    ]
    assert collect_rows(encode(unseen_df, encoding_df, "is_fill", ["x", "y"])) == [
        (9, 1, 1)
    ]
