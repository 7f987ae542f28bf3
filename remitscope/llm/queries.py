"""Queries that run each operator on a full input table with its production settings.

The input directory contains ``documents.parquet`` (``doc_id, text, lang, source, n_chars``),
``embeddings.parquet`` (``vec_id, embedding``) and ``pages.parquet`` (``page_id, url, html``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitscope.llm.jaccard import find_near_duplicates
from remitscope.llm.language import fit_language_model, identify_language
from remitscope.llm.lines import remove_common_blocks
from remitscope.llm.main_text import extract_main_text
from remitscope.llm.mixing import plan_mix, build_ramp_schedules, training_order
from remitscope.llm.neighbours import nearest_neighbours
from remitscope.llm.packing import tokenize_and_chunk, assign_pieces_to_sequences
from remitscope.llm.range_join import find_embedding_duplicates
from remitscope.llm.scoring import score_documents
from remitscope.llm.substrings import remove_duplicate_substrings
from remitscope.llm.words import normalize_whitespace, word_count
from remitscope.sources.scratch import materialize


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    embeddings = _table(spark, sf_dir, "embeddings")
    return nearest_neighbours(embeddings.filter("vec_id % 20 = 0"), embeddings)


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove previously seen 20-word spans; return the removals and a digest of the kept words."""
    deduped = remove_duplicate_substrings(
        _table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    digest = F.sha2(normalize_whitespace("text"), 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_words", "n_removed", digest, "removed_spans")


def html_extraction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(
        _table(spark, sf_dir, "pages").select("page_id", "url", "html")
    )


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove the blocks of lines that each document shares with an earlier one."""
    return remove_common_blocks(
        _table(spark, sf_dir, "documents").select("doc_id", "text")
    )


def embedding_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's link count and connected component at cosine similarity >= 0.9."""
    return find_embedding_duplicates(_table(spark, sf_dir, "embeddings"))


def source_mixing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words of each document are sampled, and when, in a weighted source mix.

    Sources have weights 1, 2, 3, 1, ... and both results come from the interleaved training stream.
    For each occurrence of a document, ``positions`` gives its position in the stream, ``steps`` the
    number of preceding samples and ``starts`` the number of preceding words.
    """
    docs = _table(spark, sf_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    plan = plan_mix(doc_sizes, build_ramp_schedules(doc_sizes), F.col("size"))
    plan = materialize(
        plan.withColumn("row", F.monotonically_increasing_id())
    )  # Ids may repeat.
    stream = training_order(plan, numbered=True)
    occurrences = F.sort_array(F.collect_list(F.struct("step", "start", "position")))
    doc_usage = stream.groupBy("row").agg(
        F.sum("size").alias("words"), occurrences.alias("uses")
    )
    return plan.join(doc_usage, "row", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.zeroifnull("words").alias("taken"),
        "source",
        F.coalesce("uses.position", F.array()).alias("positions"),
        F.coalesce("uses.step", F.array()).alias("steps"),
        F.coalesce("uses.start", F.array()).alias("starts"),
    )


def sequence_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign every document piece a position in a sequence of at most 4,096 tokens."""
    return assign_pieces_to_sequences(
        tokenize_and_chunk(_table(spark, sf_dir, "documents"))
    )


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the corpus."""
    docs = _table(spark, sf_dir, "documents").select(
        "doc_id", _is_held_out(4), "text", "lang"
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_language(docs, model).drop("text", "lang")


def lm_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with language models trained on six sevenths of the corpus."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", _is_held_out(7), "text")
    return score_documents(docs, ~F.col("held_out"))


def jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's link count and connected component at 5-gram Jaccard >= 0.8."""
    return find_near_duplicates(_table(spark, sf_dir, "documents"))


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _is_held_out(n_folds: int) -> Column:
    """Flag the documents in the held-out fold. A document with a null id is never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(2)
        .alias("held_out")
    )
