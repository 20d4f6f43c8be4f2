"""Mix sources to target weights in fixed-length word blocks. Tasks run only built-in DataFrame functions.

1. Each source's documents are concatenated in shuffled order and split into blocks.
2. Each block sampled from a source is assigned a random output shard, which gives multinomial counts per shard and
   source while keeping the totals exact.
3. Running totals of those counts index a source's slots across shards. Each epoch maps its slots to block indexes
   with its own pseudorandom permutation, so no block repeats until all have been sampled.
4. Slots are joined to blocks by index.

Planning uses only word counts. The texts are reread only to write the output.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from callcast.llm.tables import (
    WHITE_SPACE,
    deduplicate_by_id,
    with_running_total,
    materialize,
    select_text_columns,
)
from callcast.operators.joins import join_lookup

_WORD_PATTERN = f"[^{WHITE_SPACE}]+"
_SHUFFLE_ROUNDS = 48


@dataclass(frozen=True)
class MixPlan:
    """A mapping from document spans to their positions in the mixed output.

    ``sizes`` has ``doc_id``, ``source`` and ``size`` in words. ``sources`` has ``source``, ``source_size`` and
    ``target``. ``spans`` has one row per document span in the output: the block's ``shard``, its ``position``
    in that shard, its ``source`` and ``epoch``, the span's ``offset`` in the block, and ``doc_id``,
    ``first_word`` and ``n_words``. All indexes are zero-based.
    """

    sizes: DataFrame
    sources: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's ``size``, its source's size and ``target``, and its sampled word count, ``taken``."""
        sampled_counts = self.spans.groupBy("doc_id").agg(
            F.sum("n_words").alias("taken")
        )
        doc_usage = _join_by_source(
            self.sizes.join(sampled_counts, "doc_id", "left").fillna(0, ["taken"]),
            self.sources,
        )
        return doc_usage.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Return the mix as blocks with ``shard``, ``position``, ``source`` and a ``words`` array."""
        spans_by_doc = self.spans.groupBy("doc_id").agg(
            collect_list(struct("*")).alias("spans")
        )
        tokenized = deduplicate_by_id(select_text_columns(docs)).join(
            spans_by_doc.hint("shuffle_hash"), "doc_id"
        )
        tokenized = tokenized.select(
            "spans", regexp_extract_all("text", lit(_WORD_PATTERN), 0).alias("words")
        )
        span_words = tokenized.select("words", inline("spans")).withColumn(
            "words", _slice_span("words", struct("*"))
        )
        ordered_words = sort_array(collect_list(struct("offset", "words")))["words"]
        return span_words.groupBy("shard", "position", "source").agg(
            flatten(ordered_words).alias("words")
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the mix as rows of ``docs``, with one row per document for each epoch that samples it.

        If an epoch samples only part of a document, ``text`` is trimmed to match and ``n_chars``, if present, is updated.
        """
        sorted_spans = sort_array(collect_list(struct("first_word", "n_words"))).alias(
            "stretches"
        )
        doc_epochs = self.spans.groupBy("doc_id", "epoch").agg(
            sorted_spans, F.sum("n_words").alias("taken")
        )
        partial_spans = when(col("taken") < col("size"), col("stretches"))
        doc_epochs = doc_epochs.join(self.sizes, "doc_id").select(
            "doc_id", partial_spans.alias("stretches")
        )
        rows = (
            deduplicate_by_id(docs)
            .select("doc_id", struct("*").alias("row"))
            .join(doc_epochs.hint("shuffle_hash"), "doc_id")
        )

        spaced_words = array(
            regexp_extract_all("row.text", lit(f"{_WORD_PATTERN}[{WHITE_SPACE}]*"), 0)
        )
        span_words = transform(
            spaced_words,
            lambda words: transform("stretches", lambda span: _slice_span(words, span)),
        )
        text = when(col("stretches").isNull(), col("row.text")).otherwise(
            array_join(flatten(span_words[0]), "")
        )
        mixed = rows.select(col("row").withField("text", text).alias("row")).select(
            "row.*"
        )
        if "n_chars" not in docs.columns:
            return mixed
        return mixed.withColumn(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 512,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``docs`` (``doc_id``, ``text``, ``source``) according to ``weights`` (``source``, ``weight``).

    A budget of ``total_share`` times the corpus word count is split across sources by weight. Each source is capped
    at ``max_epochs`` times its size, and any shortfall is redistributed to the others. Targets are met to the
    nearest word, so a source's last block in an epoch may be partial. Shards average ``shard_blocks`` blocks. The
    mix is deterministic for a given seed.

    Words are delimited by ASCII whitespace. Null and empty texts have size 0 and are never sampled. A null source
    is treated as a regular source. Sources without a positive weight are not sampled, and multiple weights for a
    source are summed. Rows with a null id are dropped and the rest are deduplicated by id.
    """
    size = regexp_count("text", lit(_WORD_PATTERN)).cast("bigint").alias("size")
    sizes = materialize(
        select_text_columns(deduplicate_by_id(docs), "source").select(
            "doc_id", "source", size
        )
    )
    sources = materialize(
        _compute_source_targets(sizes, weights, total_share, max_epochs).transform(
            _with_block_counts, block_words
        )
    )
    block_spans = materialize(
        _pack_blocks(
            _join_by_source(sizes.filter("size > 0"), sources), block_words, seed
        )
    )
    n_shards = max(
        math.ceil((sources.agg(F.sum("n_slots")).first()[0] or 0) / shard_blocks), 1
    )
    slots = _assign_slots(
        _allocate_blocks_to_shards(block_spans, sources, n_shards, max_epochs, seed),
        sources,
        block_words,
        seed,
    )

    spans = slots.join(block_spans, ["stream", "block"])
    spans = spans.withColumn(
        "n_words", least("n_words", col("room") - col("offset"))
    ).filter("n_words > 0")
    columns = [
        "shard",
        "position",
        "source",
        "epoch",
        "offset",
        "doc_id",
        "first_word",
        "n_words",
    ]
    return MixPlan(
        sizes, sources.select("source", "source_size", "target"), spans.select(columns)
    )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources of ``docs``, in code point order with nulls last."""
    sources = materialize(docs.select("source").distinct())
    ranked = with_running_total(
        sources, "rank", lit(1), [col("source").asc_nulls_last()]
    )
    return ranked.select(
        "source",
        lit([float(w) for w in cycle])[col("rank") % len(cycle)].alias("weight"),
    )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through the pseudorandom permutation of ``0 .. size - 1`` determined by ``key``.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012), which needs no lookup table and supports any size.
    """

    def swap_or_not(position: Column, round_number: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_number), size) - position, size)
        return when(
            xxhash64(key, round_number, greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return aggregate(
        sequence(lit(1), lit(_SHUFFLE_ROUNDS)), index.cast("bigint"), swap_or_not
    )


def _join_by_source(df: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``source``, wrapping the join key in an array to make the comparison null-safe."""
    df, lookup = (
        side.withColumn("_source", array(col("source").cast("string")))
        for side in (df, lookup)
    )
    return join_lookup(df, lookup.drop("source"), ["_source"], how).drop("_source")


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, total_share: float, max_epochs: int
) -> DataFrame:
    """Compute target word counts by raising the words per unit weight until uncapped sources fill the budget."""
    sources = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.min("doc_id").alias("stream")
    )
    weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = materialize(
        _join_by_source(sources, weights, "left").fillna(0.0, ["weight"])
    )
    weight = col("weight")
    max_words = col("source_size") * max_epochs
    rate = 0.0
    while True:
        is_capped = weight * rate >= max_words
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, max_words).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (
                next_rate := (total_share * total_words - capped_words)
                / uncapped_weight
            )
            <= rate
        ):
            return sources.withColumn(
                "target", least(weight * rate, max_words.cast("double"))
            )
        rate = next_rate


def _with_block_counts(sources: DataFrame, block_words: int) -> DataFrame:
    """Add each source's rounded word target (``owed``), block count and output slot count."""
    with_counts = sources.selectExpr(
        "*",
        "bigint(round(target)) AS owed",
        f"(source_size + {block_words - 1}) DIV {block_words} AS n_blocks",
    )
    n_slots = f"owed DIV source_size * n_blocks + (owed % source_size + {block_words - 1}) DIV {block_words}"
    return with_counts.selectExpr("*", f"if(source_size = 0, 0, {n_slots}) AS n_slots")


def _pack_blocks(sizes: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Pack each source's word ``stream`` into blocks, returning one row per document span in each ``block``."""
    sort_keys = [xxhash64(lit(seed), "doc_id"), "doc_id"]
    doc_offsets = with_running_total(
        sizes.select("stream", "doc_id", "size"),
        "start",
        col("size"),
        sort_keys,
        ["stream"],
    )
    block_expr = f"explode(sequence(start DIV {block_words}, (start + size - 1) DIV {block_words})) AS block"
    doc_blocks = doc_offsets.selectExpr("*", block_expr).selectExpr(
        "*", f"start - block * {block_words} AS shift"
    )
    return doc_blocks.selectExpr(
        "stream",
        "block",
        "doc_id",
        "greatest(shift, 0) AS offset",
        "greatest(-shift, 0) AS first_word",
        f"least(shift + size, {block_words}) - greatest(shift, 0) AS n_words",
    )


def _allocate_blocks_to_shards(
    block_spans: DataFrame,
    sources: DataFrame,
    n_shards: int,
    max_epochs: int,
    seed: int,
) -> DataFrame:
    """Return the block count and first slot index for each ``stream`` and ``shard``."""
    # Derive draw indexes from the block rows so that no single row has to hold all of a source's draws.
    blocks = join_lookup(
        block_spans.filter("offset = 0").select("stream", "block"), sources, ["stream"]
    )
    draws = blocks.withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
    draws = draws.selectExpr(
        "stream", "n_slots", "epoch * n_blocks + block AS draw"
    ).filter("draw < n_slots")
    shard = pmod(xxhash64(lit(seed), "stream", "draw"), lit(n_shards)).alias("shard")
    return with_running_total(
        materialize(draws.groupBy("stream", shard).count()),
        "first",
        col("count"),
        ["shard"],
        ["stream"],
    )


def _assign_slots(
    shard_counts: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Return each slot's output position, assigned ``block`` and remaining source word budget (``room``)."""
    slots = join_lookup(shard_counts, sources, ["stream"])
    slots = slots.selectExpr("*", "explode(sequence(first, first + count - 1)) AS slot")
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64(lit(seed), "slot", "stream"), "stream", "slot"
    )
    slots = slots.withColumn(
        "position", row_number().over(shard_window) - 1
    ).selectExpr(
        "*",
        "slot DIV n_blocks AS epoch",
        "slot % n_blocks AS turn",
        f"source_size DIV {block_words} AS n_full",
    )
    epoch_slot = col("turn")
    n_full = col("n_full")
    # Keep a source's partial block last so that any slot's word offset is known without a running total.
    block = when(
        epoch_slot < n_full,
        permute_index(epoch_slot, n_full, xxhash64(lit(seed), "stream", "epoch")),
    ).otherwise(epoch_slot)
    remaining_words = expr(f"owed - epoch * source_size - turn * {block_words}")
    return slots.select(
        "shard",
        "position",
        "source",
        "stream",
        "epoch",
        block.alias("block"),
        remaining_words.alias("room"),
    )


def _slice_span(words: Column | str, span: Column) -> Column:
    return F.slice(
        words, span["first_word"].cast("int") + 1, span["n_words"].cast("int")
    )
