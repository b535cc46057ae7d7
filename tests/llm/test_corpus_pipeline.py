"""Test the pipeline stages on generated documents with injected cases, and on edge-case and empty input."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

import corpus_pipeline
from tallymill.llm.corpus import SCHEMAS, read_corpus
from tallymill.llm.token_files import TokenShard
from tallymill.workspace import materialize
from tests.llm.support import table
from tests.support import rows_of


def test_each_stage_transforms_rows_and_preserves_schema(spark, shop_dir):
    rows = rows_of(read_corpus(spark, shop_dir, "documents"))
    benchmark_text = read_corpus(spark, shop_dir, "benchmark").first().text
    words = " ".join(text for _, text, lang, *_ in rows if lang == "en").split()
    new_text, leak_prefix, long_text = (
        " ".join(words[start:stop:-2])
        for start, stop in [(400, 0), (900, 500), (200_000, 0)]
    )
    injected = {
        -1: None,
        -2: "",
        -3: "1 2 3",
        -4: f"{leak_prefix} {benchmark_text}",
        -5: long_text,
        -6: f"{new_text} and more",
        -7: new_text,
    }
    extra_rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*injected.items(), (-7, new_text), (None, "the of and")]
    ]

    docs = table(spark, rows + extra_rows, SCHEMAS["documents"])
    stage_counts = []
    expected_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        docs = materialize(stage(spark, docs, shop_dir), name)
        stage_counts.append(dict(rows_of(docs.groupBy("doc_id").count())))
    identified, deduplicated, decontaminated, mixed, encoded = stage_counts

    def filter_injected(counts):
        return {doc_id: count for doc_id, count in counts.items() if doc_id in injected}

    assert filter_injected(identified) == {-4: 1, -5: 1, -6: 1, -7: 2} and len(
        identified
    ) > 0.99 * len(rows)
    assert filter_injected(deduplicated) == {-4: 1, -5: 1, -7: 1} and set(
        deduplicated.values()
    ) == {1}
    assert (
        filter_injected(decontaminated) == {-5: 1, -7: 1}
        and len(decontaminated) > 0.85 * len(rows)
        and None in decontaminated
    )
    assert set(mixed) < set(decontaminated) and set(mixed.values()) == {1, 2}
    assert encoded == mixed


def test_run_writes_token_files_to_output_dir(spark, shop_dir, tmp_path):
    result_df = corpus_pipeline.run(
        spark, shop_dir.replace("sf0.01", "sf0.001"), str(tmp_path / "tokens")
    )
    tokens_written = sum(
        mask.true_count
        for file in tmp_path.glob("tokens/*.arrow")
        for _, mask in TokenShard(str(file))
    )
    assert rows_of(
        result_df.agg(F.sum("n_tokens"), F.max(col("start") + col("n_tokens")))
    ) == [(tokens_written, tokens_written)]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input_and_all_null_row(spark, shop_dir, name, stage):
    assert stage(spark, table(spark, [], SCHEMAS["documents"]), shop_dir).isEmpty()
    result_df = stage(spark, table(spark, [[None] * 5], SCHEMAS["documents"]), shop_dir)
    # Two stages drop the row: it has no detectable language, and its source has no words.
    assert result_df.count() == (name not in ("language_id", "source_mix"))


def test_all_stages_tolerate_invalid_utf8(spark, shop_dir):
    # Synthetic text with deliberately invalid UTF-8 bytes.
    text = concat(lit("the end "), lit(b"\xff\xc3").cast("string"))
    docs = table(spark, [(1, None, "en", None, None)], SCHEMAS["documents"]).withColumn(
        "text", text
    )
    assert all(
        stage(spark, docs, shop_dir).count() == 1 for _, stage in corpus_pipeline.STAGES
    )
