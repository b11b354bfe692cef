"""Tests for secret detection and redaction. All credentials in this file are fake."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tendermill.llm.queries import secret_scan
from tendermill.llm.secret_scans import find_secrets, redact_secrets
from tests.llm.support import corpus, sort_rows, make_edge_case_rows, get_executed_plan

EXPECTED_SECRETS_BY_SOURCE = {
    'a = "Zx81k"; b = a + "Qp77w"; db_pass = b': ["Zx81k", "Qp77w"],
    'x = "old4Value"\nx = "new4Value"\nPASSWORD = x': ["new4Value"],
    'x = "old4Value"\nx = load()\nPASSWORD = x': [],
    "const clientSecret: string = 'p@ss w0rd!';": ["p@ss w0rd!"],
    'cfg["auth.token"] => "ab12" . "cd34"': ["ab12", "cd34"],
    'private_key = ("MIIB12"\n    "AQAB34")': ["MIIB12", "AQAB34"],
    'pwd := "r00t"\npwd += "t00r"': ["r00t", "t00r"],
    'SEED=h4sh9z\nexport API_TOKEN="v1-${SEED}"': ["h4sh9z", "v1-"],
    "db:\n  user: admin\n  password: hunter2!\n": ["hunter2!"],
    "- name: DB_PASSWORD\n  value: s3cr3tval": ["s3cr3tval"],
    '<add key="smtp.pwd" value="m41lM4n"/><passphrase>op3n s3same</passphrase>': [
        "m41lM4n",
        "op3n s3same",
    ],
    'url = "Server=db;Uid=sa;Pwd=Tr0ub4dor;"': ["Tr0ub4dor"],
    'signing_key = """line1\nline2"""': ["line1\nline2"],
    'password = os.environ["PASSWORD"]\ntoken = get_token()\nsecret = "${VAULT}"\npwd = "changeme"': [],
    'password_file = "/etc/app9.conf"\ntoken_count = 123456789\nif password == "abc12345": title = "Zx81kQp77w"': [],
    "The secret: happiness. It isn't a token = gesture, she said.": [],
}


def test_scores_literals_by_assignment_target_name(spark):
    rows = find_secrets(corpus(spark, enumerate(EXPECTED_SECRETS_BY_SOURCE))).collect()
    actual = {
        row["text"]: [
            row["text"][start:end]
            for kind, start, end, *_ in row["findings"]
            if kind == "literal"
        ]
        for row in rows
    }
    assert actual == EXPECTED_SECRETS_BY_SOURCE
    assert {finding["name"] for finding in rows[0]["findings"]} == {"db_pass"}


def test_spans_use_code_point_offsets_and_short_matches_are_not_rescanned(
    spark, tmp_path
):
    cases = {
        f"😀 ToKen='{'0a' * 8}' AKIA{'Z' * 14}": (
            1,
            1,
            1,
            "assign:2:25,hex:9:25,access:27:45",
        ),
        f"AKIA{'Z' * 13} {'f' * 15} to\N{KELVIN SIGN}en={'z' * 12}": (0, 0, 0, ""),
        f"token=secret: {'z' * 12}": (0, 0, 0, ""),
        None: (0, 0, 0, ""),
    }
    corpus(spark, enumerate(cases)).write.parquet(f"{tmp_path}/documents.parquet")
    for row, (*counts, spans) in zip(
        secret_scan(spark, str(tmp_path)).sort("doc_id").collect(), cases.values()
    ):
        assert row[1:5] == (*counts, sha256(spans.encode()).hexdigest())
        assert (
            ",".join(
                span
                for span in row["spans"].split(",")
                if not span.startswith("literal")
            )
            == spans
        )


def test_assignment_span_starts_at_keyword_and_only_value_is_redacted(spark, tmp_path):
    docs = corpus(
        spark, [(1, f'db_password: "{"Zx81" * 3}" {"0" * 16}api_key={"z" * 12}')]
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    row = secret_scan(spark, str(tmp_path)).first()
    assert row["spans"] == "assign:3:26,literal:14:26,hex:28:45,assign:44:64"
    assert row[1:5] == (
        2,
        0,
        1,
        sha256(b"assign:3:26,hex:28:45,assign:44:64").hexdigest(),
    )
    assert (
        redact_secrets(docs).first()["text"]
        == 'db_password: "[SECRET]" [SECRET]pi_key=[SECRET]'
    )


def test_redacts_overlapping_findings_once_and_preserves_edge_case_rows(spark):
    docs = corpus(
        spark,
        [*make_edge_case_rows(), (7, f'é token = "{"0a" * 10}" and AKIA{"Z" * 16}')],
    )
    redacted = redact_secrets(docs)
    assert redacted.columns == docs.columns and "Exchange" not in get_executed_plan(
        redacted
    )
    expected = [*make_edge_case_rows(), (7, 'é token = "[SECRET]" and [SECRET]')]
    assert sort_rows(redacted.select("doc_id", "text")) == sort_rows(expected)


@pytest.mark.parametrize("unit", ["a=", "a:", 'a="', "s = s + s\n", "<a>"])
def test_finds_secret_after_long_assignment_sequence(spark, unit):
    docs = corpus(
        spark, [(1, f"s = 'x'\n{unit * 40_000}\npwd = 'l4stOne'")]
    ).withColumn("findings", F.lit(0))
    assert find_secrets(docs).select("findings.name").first()[0] == ["pwd"]


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(corpus(spark, [])).collect() == []
