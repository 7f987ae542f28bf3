"""Turn raw documents into packed training sequences in five stages.

Each stage is a function of ``(spark, docs, sf_dir)`` that consumes the previous stage's output.
All stages except the last preserve their input columns, and all of them accept empty input.

    spark-submit corpus_pipeline.py CORPUS_FOLDER NEW_OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitscope.llm.jaccard import drop_near_duplicates
from remitscope.llm.language import fit_language_model, identify_language
from remitscope.llm.lines import remove_common_blocks
from remitscope.llm.mixing import plan_mix, build_ramp_schedules, training_order
from remitscope.llm.packing import tokenize_and_chunk, assign_pieces_to_sequences
from remitscope.llm.words import WORD_PATTERN, word_count
from remitscope.session import build_session
from remitscope.sources.scratch import LoopState, scratch_scope

MIN_LANGUAGE_SCORE = 0.4


def identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose language is identified by a model fit on the corpus's ``lang`` labels.

    Drops texts that are null, contain no letters or score below ``MIN_LANGUAGE_SCORE``. A missing
    or incorrect label does not exclude a document, but an entirely unlabeled corpus yields no rows.
    """
    scored_df = identify_language(
        _alias_passthrough_columns(docs, "text"), fit_language_model(docs)
    )
    return scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select(
        _restore_column_names(docs, "text")
    )


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove line blocks seen in earlier documents, dropping a document if this leaves no words."""
    deduped_df = remove_common_blocks(
        _alias_passthrough_columns(docs, "doc_id", "text")
    )
    filtered_df = deduped_df.filter(
        (F.col("n_removed") == 0) | F.col("text").rlike(WORD_PATTERN)
    )
    filtered_df = filtered_df.select(_restore_column_names(docs, "doc_id", "text"))
    if "n_chars" in docs.columns:
        filtered_df = filtered_df.withColumn("n_chars", F.length("text").cast("bigint"))
    return filtered_df


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping one copy of the document with the lowest ID in each group."""
    return drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents with at least one word in training order, repeated per the mix plan."""
    input_cols = "doc_id", "text", "source"
    plan = plan_mix(
        _alias_passthrough_columns(docs, *input_cols),
        build_ramp_schedules(docs),
        word_count("text"),
    )
    return training_order(plan).select(_restore_column_names(docs, *input_cols))


def packed_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every row, including duplicates, into sequences of at most 4,096 tokens.

    The mix is written as files in training order, and sequence IDs follow that order by shard.
    """
    return assign_pieces_to_sequences(
        tokenize_and_chunk(docs, phase=F.input_file_name())
    )


PIPELINE_STAGES = [
    ("language_id", identified_languages),
    ("line_dedup", without_repeated_lines),
    ("jaccard_join", without_near_duplicates),
    ("source_mixing", mixed_sources),
    ("sequence_packing", packed_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing Parquet between stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    loop_state = LoopState()
    for _, stage in PIPELINE_STAGES:
        with scratch_scope(spark):
            docs = loop_state.replace(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the place of every piece")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.corpus).write.parquet(args.output)


def _alias_passthrough_columns(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Alias passthrough columns by position so an operator's output cannot overwrite them."""
    return docs.toDF(
        *[
            name if name in input_cols else f"c{i}"
            for i, name in enumerate(docs.columns)
        ]
    )


def _restore_column_names(docs: DataFrame, *input_cols: str) -> list[Column]:
    return [
        F.col(new).alias(old)
        for new, old in zip(
            _alias_passthrough_columns(docs, *input_cols).columns, docs.columns
        )
    ]


if __name__ == "__main__":
    main()
