"""Pipeline that turns raw documents into shuffled token shards for language model training.

``sf_dir`` is a directory containing the ``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last
returns the documents to pass downstream, with the input schema unchanged.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from duebook.llm.columns import word_count
from duebook.llm.corpus import compact_write_config, read_table
from duebook.llm.decontamination import drop_contaminated
from duebook.llm.mixing import assign_cyclic_weights, mix_documents
from duebook.llm.near_duplicates import drop_near_duplicates
from duebook.llm.queries import training_labels
from duebook.llm.token_shards import write_token_shards
from duebook.llm.toxicity import drop_toxic, fit_toxicity_model
from duebook.session import build_session
from duebook.sources.scratch import ScratchTable
from duebook.sources.tables import output_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``labels``."""
    return drop_toxic(docs, fit_toxicity_model(docs, training_labels(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, linking documents that share 80% of their five-word shingles."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from ``benchmark``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to cyclic source weights of 1, 2, 3, preserving the total word count."""
    return mix_documents(docs, assign_cyclic_weights(docs), word_count())


def write_shards(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write token shards to ``output``, or to a new directory on shared storage, and return the sequence index."""
    return write_token_shards(docs, output_folder(spark, output))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_shards", write_shards),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply the ``STAGES`` to ``documents``, write the shards to ``output`` and return their index.

    Each stage's output is checkpointed as Parquet on shared storage, so losing an executor only recomputes part of
    one stage. Each checkpoint is deleted as soon as the next stage has been written.
    """
    *transform_stages, (_, write_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    previous_checkpoint = None
    for _, stage in transform_stages:
        with compact_write_config(spark):
            checkpoint = ScratchTable(stage(spark, docs, sf_dir))
        if previous_checkpoint is not None:
            previous_checkpoint.discard()
        docs = checkpoint.rows
        previous_checkpoint = checkpoint
    index_df = write_stage(spark, docs, sf_dir, output)
    previous_checkpoint.discard()
    return index_df


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into shuffled token shards."
    )
    parser.add_argument(
        "source",
        help="folder that holds documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new shared folder for the shards")
    args = parser.parse_args()
    index_df = run(build_session(), args.source, args.output)
    print(f"{index_df.count()} sequences written to {args.output}")


if __name__ == "__main__":
    main()
