"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Every
stage except the last returns rows from its input with all columns unchanged, and all stages accept
empty input. See the operator docstrings for how nulls, ties and duplicate rows are handled.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from weatherlake.llm import production
from weatherlake.llm.exact_dedup import drop_exact_duplicates
from weatherlake.llm.language_id import (
    filter_by_language_score,
    train_language_profiles,
)
from weatherlake.llm.mixing import sample_documents
from weatherlake.llm.simhash import drop_near_duplicates
from weatherlake.session import build_session, materialize_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train language profiles on the labelled documents and drop documents that match no profile.

    Null texts and texts without letters are always dropped. If no document is labelled, all other rows are kept.
    """
    docs = production.ensure_parallelism(docs)
    return filter_by_language_score(docs, train_language_profiles(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null text is treated as the empty string."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster. Texts without words form a single cluster."""
    return drop_near_duplicates(
        docs,
        shingle_words=production.SHINGLE_WORDS,
        max_distance=production.MAX_BIT_DISTANCE,
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target word share. Upsampled rows keep their id."""
    return sample_documents(docs, production.MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every row, including duplicates, into sequences. Null text yields a single EOS token."""
    return production.packing_manifest(docs)


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("mix_sources", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, stages: Sequence[tuple[str, Callable]] = STAGES
) -> DataFrame:
    """Run the stages on the ``documents`` table, materializing each stage's output in the shared directory."""
    df = production.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in stages:
        df = materialize_table(stage(spark, df, sf_dir))
    return df


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write the training sequences themselves, with their token ids."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args(argv)
    production.training_sequences(
        run(build_session(), args.tables, STAGES[:-1])
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
