"""Compression-based language identification.

Each language has a zstandard raw-content dictionary: sample text that the compressor can back-reference. The
predicted language is the one whose dictionary gives the smallest compressed size. A prediction is rejected if its
margin over the runner-up is too small.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    greatest,
    left,
    length,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from callcast.llm.arrays import (
    SLICE_BYTES,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    split_rows_by_size,
    segment_sums,
)

UNDETERMINED = "und"
MAX_MODEL_BYTES = 2**26
_PREDICTION_SCHEMA = "lang_pred string, score double, margin double, rejected boolean"
_EXCERPT_CHARACTERS = 512
# Compress long texts in chunks; otherwise matches within the text would outweigh dictionary matches.
_CHUNK_BYTES = 2048
# Without compressible padding, zstandard stores short texts uncompressed, giving every language the same size.
_PADDING = bytes(64)
# Each byte that a language saves over another multiplies its odds by about 1.3.
_BYTES_PER_NAT = 4.0


def fit(docs: DataFrame, dictionary_bytes: int = 2**17) -> dict[str, bytes]:
    """Build a compression dictionary for each ``lang`` in ``docs`` from sampled text excerpts.

    Each dictionary is capped at ``dictionary_bytes``, and together they must fit in ``MAX_MODEL_BYTES``. Rows with
    a null ``lang`` or no letters are ignored, and duplicate texts are used only once.
    """
    labelled = docs.select(
        col("lang").cast("string"), col("text").cast("string")
    ).filter("lang IS NOT NULL")
    max_languages = MAX_MODEL_BYTES // dictionary_bytes
    counts = labelled.groupBy("lang").count().limit(max_languages + 1).collect()
    if len(counts) > max_languages:
        raise ValueError(
            f"Dictionaries of {dictionary_bytes} bytes leave room for {max_languages} languages."
        )

    # Oversample to compensate for short and duplicate texts.
    sample_size = 4 * -(-dictionary_bytes // _EXCERPT_CHARACTERS)
    counts_df = broadcast(
        docs.sparkSession.createDataFrame(counts, "lang string, n bigint")
    )
    sampled = labelled.join(counts_df, "lang").withColumn("draw", xxhash64("text"))
    sampled = sampled.filter(pmod("draw", col("n")) < sample_size)
    start = 1 + pmod("draw", greatest(length("text") - _EXCERPT_CHARACTERS + 1, lit(1)))
    excerpts = sampled.select(
        "lang",
        "draw",
        substring("text", start.cast("int"), _EXCERPT_CHARACTERS).alias("text"),
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    ranked = (
        excerpts.filter(col("text").rlike(r"\p{L}"))
        .distinct()
        .withColumn("place", rank)
    )
    sorted_texts = sort_array(collect_list(struct("place", "text")))["text"]
    text_by_lang = (
        ranked.filter(col("place") <= sample_size)
        .groupBy("lang")
        .agg(array_join(sorted_texts, " ").alias("text"))
    )
    samples = text_by_lang.select("lang", left("text", lit(dictionary_bytes))).collect()
    return {
        lang: text.lower().encode()[:dictionary_bytes] for lang, text in sorted(samples)
    }


def verdict(
    text: Column, dictionaries: dict[str, bytes], min_margin: float = 0.01
) -> Column:
    """Predict each text's language as a struct of ``lang_pred``, ``score``, ``margin`` and ``rejected``.

    ``margin`` is the fraction of bytes the best language saves over the runner-up. Predictions below ``min_margin``
    are marked as rejected but retain their ``lang_pred``. Ties are broken alphabetically. ``score`` is the best
    language's softmax probability. Null texts and texts without letters are rejected as ``und`` with score 0, as
    are all texts when ``dictionaries`` is empty.
    """
    languages = sorted(dictionaries)

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict_language(texts: pa.Array) -> pa.Array:
        compressors = [_compressor(dictionaries[lang]) for lang in languages]
        row_slices = split_rows_by_size(np.diff(flatten_bytes(texts)[1]), SLICE_BYTES)
        sizes = np.concatenate(
            [_compressed_sizes(texts[rows], compressors) for rows in row_slices]
        )
        has_letters = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        sorted_sizes = np.sort(sizes, axis=1)
        margin = has_letters * (
            1 - sorted_sizes[:, 0] / np.maximum(sorted_sizes[:, 1], 1)
            if len(languages) > 1
            else 1.0
        )
        score = has_letters / np.exp(
            (sorted_sizes[:, :1] - sorted_sizes) / _BYTES_PER_NAT
        ).sum(axis=1)
        lang_pred = pa.array([*languages, UNDETERMINED]).take(
            np.where(has_letters, sizes.argmin(axis=1), len(languages))
        )
        fields = [lang_pred, score, margin, ~has_letters | (margin < min_margin)]
        return pa.StructArray.from_arrays(
            fields, ["lang_pred", "score", "margin", "rejected"]
        )

    if not languages:
        return struct(lit(UNDETERMINED), lit(0.0), lit(0.0), lit(True)).cast(
            f"struct<{_PREDICTION_SCHEMA}>"
        )
    return predict_language(text.cast("string"))


def detect_language(
    docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Return ``doc_id`` and the :func:`verdict` fields for each row. Null and duplicate IDs are preserved."""
    predictions = docs.select(
        "doc_id", verdict(col("text"), dictionaries, min_margin).alias("verdict")
    )
    return predictions.select("doc_id", "verdict.*")


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    # Allow word-length matches, which carry the language signal. Minimize frame headers, which carry none.
    parameters = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=max(len(content), _CHUNK_BYTES).bit_length() + 1,
        hash_log=17,
        chain_log=17,
        search_log=3,
        min_match=4,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _compressed_sizes(
    texts: pa.Array, compressors: list[zstandard.ZstdCompressor]
) -> np.ndarray:
    """Return compressed sizes in bytes, with one row per text and one column per language."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    chunk_counts = -(-np.diff(offsets) // _CHUNK_BYTES)
    starts = (
        np.repeat(offsets[:-1], chunk_counts)
        + _CHUNK_BYTES * concat_ranges(0, chunk_counts)
    ).tolist()
    chunks = [
        data[start:end].tobytes() + _PADDING
        for start, end in zip(starts, [*starts[1:], len(data)])
    ]
    sizes = (
        np.array([len(compressor.compress(chunk)) for chunk in chunks], np.int64)
        for compressor in compressors
    )
    return np.column_stack(
        [
            segment_sums(chunk_sizes, lengths_to_offsets(chunk_counts))
            for chunk_sizes in sizes
        ]
    )
