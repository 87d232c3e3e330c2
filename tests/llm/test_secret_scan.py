"""Test secret detection and redaction. All credentials used here are fake."""

import random
import string

import pytest

from blotter.errors import NoTrainingDataError
from blotter.llm import secret_scan
from blotter.llm.secret_candidates import Featuriser, find_candidates
from blotter.llm.secret_examples import generate_synthetic_findings
from blotter.llm.secret_scan import MASK
from tests.brute_force import to_sorted_pandas
from tests.llm.corpora import make_edge_case_texts, random_text, create_test_df
from tests.support import assert_rows, collect_rows


def random_string(alphabet: str, length: int) -> str:
    return "".join(random.Random(length).choices(alphabet, k=length))


ALPHANUMERIC = string.ascii_letters + string.digits
HEX = "0123456789abcdef"
SECRET_SAMPLES = [
    ("password={}", random_string(HEX, 18)),
    ('token = "{}"', random_string(HEX, 40)),
    ("DB_PASSWORD: {}", random_string(ALPHANUMERIC + "!#", 14)),
    ('{{"clientSecret": "{}"}}', random_string(ALPHANUMERIC, 32)),
    ("😀 {}.", "AKIA" + random_string(string.ascii_uppercase, 16)),
    ("{}", "ghp_" + random_string(ALPHANUMERIC, 36)),
    ("mysql://app:{}@host/db", random_string(ALPHANUMERIC, 15)),
    (
        "{}",
        "-----BEGIN {0}\n{1}\n-----END {0}".format(
            "PRIVATE KEY-----", random_string(ALPHANUMERIC, 120)
        ),
    ),
]
NON_SECRET_SAMPLES = [
    "password=your_password_here",
    "api_key = ${SERVER_KEY}",
    "token: xxxxxxxxxxxxxxxx",
    f"commit {random_string(HEX, 40)}",
    f'checksum = "{random_string(HEX, 64)}"',
    "skaldornvikthrundgraldornvik",
]


@pytest.fixture(scope="module")
def dictionary(spark) -> list[str]:
    return secret_scan.build_dictionary(create_test_df(spark, make_edge_case_texts(0)))


@pytest.fixture(scope="module")
def secret_filter(spark, dictionary) -> secret_scan.SecretFilter:
    return secret_scan.fit_filter(
        generate_synthetic_findings(spark, dictionary), dictionary
    )


def test_finds_value_assigned_to_long_variable_name():
    candidate = find_candidates("the_very_long_name_of_a_key=a1b2c3d4")[-1]
    assert (candidate.start, candidate.end, candidate.value) == (28, 36, "a1b2c3d4")


def test_dictionary_coverage_counts_each_character_once():
    assert Featuriser(["house", "boat", "useb"]).coverage("HouseBoat123") == 9 / 12


def test_random_forest_classifies_held_out_findings(spark, secret_filter, dictionary):
    findings = generate_synthetic_findings(
        spark, dictionary, 1_000, seed=7
    ).withColumnRenamed("is_secret", "truth")
    predictions = to_sorted_pandas(secret_filter.judge(findings))
    assert (predictions.is_secret == predictions.truth).mean() > 0.97


@pytest.mark.parametrize("setting", ["configure", "no_broadcast"])
def test_redacts_secrets_and_preserves_other_content(
    spark, request, secret_filter, setting
):
    request.getfixturevalue(setting)
    rng = random.Random(22)
    prefix = random_text(rng, 3_000)
    suffix = random_text(rng, 20)
    pairs = [
        (line.format(secret), line.format(MASK)) for line, secret in SECRET_SAMPLES
    ] + [(line, line) for line in NON_SECRET_SAMPLES]
    pairs = [tuple(f"{prefix} {line} {suffix}" for line in pair) for pair in pairs]
    pairs += [pairs[0], tuple(map("\n".join, zip(*pairs)))]
    docs = create_test_df(
        spark,
        [
            *((doc_id, text) for doc_id, (text, _) in enumerate(pairs)),
            *make_edge_case_texts(100),
        ],
    )
    expected = create_test_df(
        spark,
        [
            *((doc_id, text) for doc_id, (_, text) in enumerate(pairs)),
            *make_edge_case_texts(100),
        ],
    )
    assert_rows(
        secret_scan.redact(docs, secret_filter, path="source"), collect_rows(expected)
    )

    (finding,) = (
        secret_scan.scan_secrets(docs.where("doc_id = 4"), secret_filter)
        .first()
        .findings
    )
    assert (
        pairs[4][0][finding.start : finding.end] == SECRET_SAMPLES[4][1]
        and finding.is_secret
    )


def test_empty_table_has_no_findings_and_fit_filter_raises(spark, secret_filter):
    assert secret_scan.scan_secrets(create_test_df(spark, []), secret_filter).isEmpty()
    with pytest.raises(NoTrainingDataError):
        secret_scan.fit_filter(generate_synthetic_findings(spark, [], 0), [])
