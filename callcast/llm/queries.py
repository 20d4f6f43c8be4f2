"""Predefined queries that apply each operator, with its production parameters, to the tables in a data directory.

The directory contains ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``), ``labels.parquet``
(``doc_id``, ``toxic``) and ``benchmark.parquet`` (``item_id``, ``text``). Vocabulary files are read from
``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    crc32,
    lit,
    sort_array,
    struct,
)

from callcast.llm import language, mixing, token_counts, token_files, toxicity
from callcast.llm.decontamination import find_contamination
from callcast.llm.line_dedup import remove_similar_lines
from callcast.llm.near_dedup import find_near_duplicates
from callcast.llm.suffix_dedup import remove_duplicate_substrings
from callcast.runtime import new_scratch_path
from callcast.sources.dataset import read_table


def table(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return read_table(spark, data_dir, name, as_stored=True)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences, training on labels from four of five folds."""
    docs = table(spark, data_dir)
    is_held_out = _assign_fold(5) == 0
    model = toxicity.fit(docs, table(spark, data_dir, "labels").filter(~is_held_out))
    predicted = (col("score") >= 0.5).cast("int")
    return toxicity.score(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "n_sentences",
        "offending",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document without the lines that share 80% of their words with an earlier line."""
    return remove_similar_lines(table(spark, data_dir))


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens using greedy word-piece tokenization and a 32,000-token vocabulary."""
    vocabulary = token_counts.load_sentencepiece_vocabulary(
        _vocabulary_file("piece_bpe_32k.model", tokenizer_dir)
    )
    return token_counts.count_tokens(table(spark, data_dir), vocabulary)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark item count, maximum coverage and matched tiles."""
    docs = table(spark, data_dir)
    leaks = (
        find_contamination(docs, table(spark, data_dir, "benchmark"))
        .groupBy("doc_id")
        .agg(
            count("*").alias("n_items"),
            F.max("coverage").alias("coverage"),
            sort_array(collect_list(struct("item_id", "coverage", "tiles"))).alias(
                "leaks"
            ),
        )
    )
    report = (
        docs.select("doc_id")
        .join(leaks, "doc_id", "left")
        .fillna(0, ["n_items", "coverage"])
    )
    return report.select(
        "doc_id",
        (col("n_items") > 0).alias("contaminated"),
        "n_items",
        "coverage",
        "leaks",
    )


def training_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix of 1.5 times the corpus size, with cyclic source weights 3, 1, 2 and at most two epochs per source."""
    return mixing.mix_sources(
        docs,
        mixing.assign_cyclic_weights(docs, (3, 1, 2)),
        total_share=1.5,
        max_epochs=2,
    )


def source_mix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the training mix samples from each document."""
    return training_mix(table(spark, data_dir)).usage()


def export_and_verify_tokens(
    docs: DataFrame, path: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write ``docs`` as byte-level BPE ids, read them back and return a document index with checksums and the path.

    ``path`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    path = path or new_scratch_path(docs.sparkSession, "tokens")
    token_files.write_tokens(
        docs, path, _vocabulary_file("byte_bpe_50k.json", tokenizer_dir)
    )
    return token_files.read_tokens(docs.sparkSession, path).select(
        "doc_id",
        "start",
        "n_tokens",
        crc32("ids").alias("ids_crc32"),
        lit(path).alias("folder"),
    )


def token_file_index(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's offset, length and checksum in the compressed token files."""
    return export_and_verify_tokens(
        table(spark, data_dir), tokenizer_dir=tokenizer_dir
    ).drop("folder")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using dictionaries fitted on two of three folds."""
    docs = table(spark, data_dir)
    is_held_out = _assign_fold(3) == 1
    predictions = language.detect_language(
        docs, language.fit(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        "margin",
        "rejected",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 200-byte substrings and return each document's removal counts and remaining-text digest."""
    return remove_duplicate_substrings(table(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using four-word shingles."""
    return find_near_duplicates(table(spark, data_dir), shingle_words=4)


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _vocabulary_file(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
