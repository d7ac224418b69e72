"""Model registry tests. All documents, including the deliberately malformed ones, are synthetic."""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime

import pytest

from forecourt.operators import registry
from forecourt.sources.registry_json import read_documents, read_entries
from tests.comparing import collect_sorted_tuples


def run(
    run_id: int, model: str, rmse: float | None, day: int, registry_id: int = 0
) -> tuple:
    params = [{"name": "k", "value": str(run_id)}]
    finished_at = datetime(2026, 7, day, tzinfo=UTC)
    return (
        run_id,
        registry_id,
        model,
        {"rmse": rmse},
        params,
        1.005,
        finished_at,
        "note",
        ["x"],
    )


def make_registry_document(**rmse_by_model: float | None) -> str:
    return json.dumps(
        {"models": {m: {"metrics": {"RMSE": r}} for m, r in rmse_by_model.items()}}
    )


@pytest.fixture
def documents(frame):
    return lambda *texts: frame(enumerate(texts), "registry_id bigint, content string")


def test_reads_only_complete_valid_json(documents):
    valid = '{"models": {"A": {"n": 1}}}'
    malformed = [
        None,
        "",
        " ",
        valid[:-1],
        f"{valid}x",
        f"{valid}{valid}",
        f"{valid},{valid}",
        f'{valid},"end"]',
        f"[{valid}]",
        json.dumps(valid),
        valid.replace('"', "'"),
        valid.replace('"n"', "7"),
        *(
            valid.replace("1", token)
            for token in ("NaN", "01", "1.", "+1", "1,", '"\\x"', '"a\nb"')
        ),
        '{"models": "{\\"A\\": {}}"}',
        '{"models": [{"A": {}}]}',
        '{"x": {"models": {"A": {}}}}',
    ]
    assert collect_sorted_tuples(
        read_entries(documents(f"\n {valid}\n", *malformed)), "registry_id"
    ) == [(0,)]


def test_parsing_matches_stdlib_json_on_fuzzed_documents(documents):
    rng, texts = random.Random(5), []
    for _ in range(1500):
        chars = list(
            '{"a":[-1.5e3,true,null],"models":{"K\\"":{"b":"\\u00e9:"},"L":0}}'
        )
        for _ in range(rng.randint(1, 2)):
            chars[rng.randrange(len(chars))] = rng.choice(["", *'{}[]",:\\ 1e-'])
        texts.append("".join(chars))

    def parse_model_names(text: str) -> list[str]:
        try:
            return list(json.loads(text)["models"].keys())
        except (ValueError, KeyError, TypeError, AttributeError):
            return []

    expected = [
        (registry_id, order, name)
        for registry_id, text in enumerate(texts)
        for order, name in enumerate(parse_model_names(text), start=1)
    ]
    entries_df = read_entries(documents(*texts))
    assert (
        collect_sorted_tuples(entries_df, "registry_id", "model_order", "model")
        == expected
    )


def test_duplicate_key_keeps_first_position_and_last_value(documents):
    text = """{"models": {"gone": {}}, "models": {
        "\\u0041": {"train_seconds": 1}, "B": 7,
        "A": {"metrics": {"RMSE": 9, "RMSE": 2, "MAE": "1", "r2": 1}, "trained_at": 5}}}"""
    columns = "model_order", "model", "rmse", "mae", "r2", "train_seconds", "trained_at"
    assert collect_sorted_tuples(read_entries(documents(text)), *columns) == [
        (1, "A", 2, None, None, None, None),
        (2, "B", None, None, None, None, None),
    ]


def test_best_params_preserve_source_formatting(documents):
    params_json = '"a": 0, "a": 100, "b": 0.10, "c": 1e-05, "d": false, "e": "true", "f": "", "g": [1]'
    text = '{"models": {"M": {"best_params": {' + params_json + ', "h": null}}}}'
    entries_df = read_entries(documents(text))
    assert dict(
        collect_sorted_tuples(registry.best_params(entries_df), "param", "value")
    ) == {
        "a": "100",
        "b": "0.10",
        "c": "1e-05",
        "d": "False",
        "e": "true",
        "f": "",
        "g": None,
        "h": None,
    }


def test_reads_multiline_files_and_treats_missing_file_as_empty(spark, tmp_path):
    (tmp_path / "a.json").write_text(
        json.dumps(json.loads(make_registry_document(A=0.5)), indent=2)
    )
    existing_df = read_entries(read_documents(spark, str(tmp_path)))
    missing_df = read_entries(read_documents(spark, f"{tmp_path}/absent.json"))
    assert collect_sorted_tuples(existing_df, "model", "rmse") == [("A", 0.5)]
    assert (missing_df.collect(), missing_df.dtypes) == ([], existing_df.dtypes)


def test_best_model_breaks_ties_by_document_order(documents):
    texts = (
        make_registry_document(A=None, C=0.5, B=0.5),
        make_registry_document(A=None),
        None,
    )
    assert collect_sorted_tuples(
        registry.best_model(read_entries(documents(*texts), keep_empty=True))
    ) == [
        (0, 3, "C", 0.5),
        (1, 1, None, None),
        (2, 0, None, None),
    ]
