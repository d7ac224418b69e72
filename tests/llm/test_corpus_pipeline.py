from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from forecourt.llm import queries
from forecourt.queries.tables import table
from forecourt.sources.store import read_table
from tests.comparing import collect_sorted_tuples
from tests.llm.test_near_duplicates import brute_force_deduplicate


def test_each_stage_processes_previous_stage_output(
    spark, data_dir, tmp_path, monkeypatch
):
    base_df = queries.documents(spark, data_dir)
    labels_df = table(spark, data_dir, "labels")
    null_df = spark.range(2).select(
        *(F.lit(None).cast(field.dataType) for field in base_df.schema)
    )
    df = (
        base_df.union(base_df.filter("doc_id < 9"))
        .union(null_df)
        .withColumn("row", F.lit("extra"))
    )
    df.write.parquet(f"{tmp_path}/documents.parquet")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    monkeypatch.setattr(
        corpus_pipeline, "scratch_folder", lambda *_: f"{tmp_path}/stages"
    )

    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    stage_dfs = [
        read_table(spark, f"{tmp_path}/stages/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(stage_df.columns == df.columns for stage_df in stage_dfs[:-1])
    filtered, exact_deduped, near_deduped, mixed = (
        collect_sorted_tuples(stage_df, "doc_id", "text") for stage_df in stage_dfs[:-1]
    )

    retained_ids = {doc_id for doc_id, _ in filtered}
    assert all(
        (row.doc_id in retained_ids) == row.quality for row in labels_df.collect()
    )
    assert (
        len(exact_deduped)
        == len({" ".join((text or "").split()) for _, text in filtered})
        < len(filtered)
    )
    reference = brute_force_deduplicate([text for _, text in exact_deduped])
    assert (
        near_deduped
        == [row for row, (*_, is_kept) in zip(exact_deduped, reference) if is_kept]
        != exact_deduped
    )
    assert set(mixed) < set(near_deduped) and 1 < max(Counter(mixed).values()) <= 3
    decoded_col = queries.load_multilingual_codec().decode("token_ids").cast("string")
    assert collect_sorted_tuples(encoded_df.select("doc_id", decoded_col)) == mixed
    resumed_df = corpus_pipeline.run_stages(
        spark, str(tmp_path), f"{tmp_path}/stages", resume=True
    )
    assert sorted(resumed_df.inputFiles()) == sorted(encoded_df.inputFiles())


def test_every_stage_handles_empty_corpus(spark, data_dir):
    empty_df = queries.documents(spark, data_dir).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty_df, data_dir).collect() == []
