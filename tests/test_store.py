from __future__ import annotations

import pytest

from forecourt import runtime
from forecourt.operators import lookup
from forecourt.sources import store
from tests.comparing import collect_sorted_tuples


def test_failed_write_preserves_previous_version(spark, tmp_path):
    (tmp_path / "unrelated.txt").write_text("kept")
    store.write_table(spark.range(1), str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        store.write_table(
            spark.range(1).selectExpr("int(raise_error('stopped')) x"), str(tmp_path)
        )
    assert collect_sorted_tuples(store.read_table(spark, str(tmp_path))) == [(0,)]
    store.write_table(spark.range(5, 6), str(tmp_path))
    assert collect_sorted_tuples(store.read_table(spark, str(tmp_path))) == [(5,)]
    assert (tmp_path / "unrelated.txt").read_text() == "kept"


def test_uncommitted_write_is_treated_as_missing(spark, tmp_path):
    with pytest.raises(KeyboardInterrupt), store.new_version(
        spark, str(tmp_path)
    ) as path:
        spark.range(3).write.parquet(path)
        raise KeyboardInterrupt
    assert not store.is_written(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.read_table(spark, str(tmp_path))


def test_directory_is_listed_only_without_valid_version_hint(
    spark, tmp_path, monkeypatch
):
    def write_version() -> str:
        with store.new_version(spark, str(tmp_path)) as path:
            return store.version_name(path)

    patterns = [write_version()]
    last_match = store._last_match
    monkeypatch.setattr(
        store, "_last_match", lambda s, p: patterns.append(p) or last_match(s, p)
    )
    latest_version = [write_version() for _ in range(5)][-1]
    assert store.current_version(spark, str(tmp_path)).endswith(latest_version)
    assert not any("*" in pattern for pattern in patterns)

    (tmp_path / store.HINT_FILE).write_text('["v0000')
    assert store.current_version(spark, str(tmp_path)).endswith(latest_version)
    assert write_version().startswith("v000000007-")


def test_lookup_size_is_checked_before_collecting_rows(spark, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 1 << 20)
    collected = []
    to_arrow = type(spark.range(0)).toArrow

    def spy_to_arrow(df):
        collected.append(to_arrow(df))
        return collected[-1]

    monkeypatch.setattr(type(spark.range(0)), "toArrow", spy_to_arrow)
    wide_df = spark.range(30).selectExpr("id", "repeat('x', 100000) AS note")
    assert (
        lookup.collect_if_small(wide_df) is None
        and not lookup.Lookup.of(wide_df, ["id"]).is_small
    )
    assert lookup.Lookup.of(wide_df.limit(3), ["id"]).is_small
    assert sum(table.nbytes for table in collected) < 10_000
    assert lookup.collect_if_small(spark.range(5_000)).num_rows == 5_000


def test_empty_table_preserves_schema(spark, frame, tmp_path):
    store.write_table(frame([], "a int, b string"), str(tmp_path))
    assert store.read_table(spark, str(tmp_path)).dtypes == [
        ("a", "int"),
        ("b", "string"),
    ]


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in runtime.scratch_folder(
        spark, "anything"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_local_temp_dir_is_rejected_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime._create_temporary_folder(master)
