"""Build training token files from raw documents: filter, deduplicate, decontaminate, mix and tokenize.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage consumes the output of the previous stage, and its result is materialized as Parquet.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallymill.llm.corpus import read_corpus
from tallymill.llm.decontamination import Benchmark, decontaminate
from tallymill.llm.jaccard_join import JaccardJoin
from tallymill.llm.language_id import LanguageModel, filter_by_language_score
from tallymill.llm.mixing import Mixer, compute_source_targets
from tallymill.llm.token_files import build_token_digests
from tallymill.session import configure_shuffle_partitions, start_session
from tallymill.sources.tables import table_path
from tallymill.workspace import (
    drop_scratch_table,
    materialize,
    remove_scratch,
    new_scratch_path,
    stored_bytes,
)


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no dominant language, including those with null or empty text.

    The model is trained on the documents' own labels. Unlabeled documents are scored like any other.
    """
    return filter_by_language_score(docs, LanguageModel.fit(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Rows with no id or no words are all kept."""
    return JaccardJoin(docs).deduplicated()


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain an item from the benchmark in ``sf_dir``. Null and empty texts never match."""
    return decontaminate(docs, Benchmark(read_corpus(spark, sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times so that every source, including null, approaches its target size.

    A source with no words has a target of 0 and is dropped.
    """
    mixer = Mixer(docs)
    return mixer.mix(
        mixer.plan({"source": compute_source_targets(mixer.group_sizes("source"))})
    )


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write each row's token ids and return a digest per stored row. Null text encodes to just the end token."""
    return build_token_digests(docs, folder or new_scratch_path(spark, "tokens"))


# Every stage reads the full text and returns no rows for empty input. All but the last preserve extra columns.
STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, token_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Token files go to ``token_dir``, or scratch space by default."""
    stages = dict(STAGES)
    if token_dir:
        stages["token_files"] = partial(write_tokens, folder=token_dir)
    docs = raw_docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in stages.items():
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir), name)
        if previous_docs is not raw_docs:
            drop_scratch_table(previous_docs)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output_dir", help="gets the folders tokens and documents, which must not exist"
    )
    args = parser.parse_args()

    spark = start_session("corpus_pipeline")
    configure_shuffle_partitions(
        spark, lambda: stored_bytes(spark, table_path(args.data_dir, "documents"))
    )
    try:
        digests = run(spark, args.data_dir, f"{args.output_dir}/tokens")
        digests.write.parquet(f"{args.output_dir}/documents")
    finally:
        remove_scratch(spark)


if __name__ == "__main__":
    main()
