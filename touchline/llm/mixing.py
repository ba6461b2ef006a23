"""Mix sources to target weights with capped water-filling, using only DataFrame functions.

Each source gets a target word count, which is met by full epochs over the source plus one partial
epoch that samples documents in a seeded random order. The plan is only one row per source, so no
text is shuffled and no source has to fit in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    expr,
    get,
    inline,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    shiftright,
    struct,
    when,
    xxhash64,
)

from touchline.functions.expressions import collection_literal
from touchline.operators.groups import lookup
from touchline.operators.ordered import OrderedGroups
from touchline.operators.selection import unique_column_name
from touchline.scratch import materialize

# A word is a sequence of any characters other than ASCII whitespace.
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# A document's sampling hash has three radix digits of 12 bits each.
_DIGITS, _DIGIT_BITS = 3, 12


def _word_count() -> Column:
    word_count = regexp_count(col("text").cast("string"), lit(_WORD_PATTERN))
    return coalesce(word_count, lit(0)).cast("bigint")


def _source_key() -> Column:
    """Return a null-safe join key for ``source`` that sorts by code point, nulls last."""
    return struct(
        isnull("source").alias("unnamed"), col("source").cast("string").alias("source")
    )


def _sampling_hash(seed: int) -> Column:
    return pmod(xxhash64(lit(seed), "doc_id", "text"), 2 ** (_DIGITS * _DIGIT_BITS))


def cycled_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin by code point, nulls last."""
    sources = materialize(docs.select(_source_key().alias("key")).distinct())
    ordered_sources = OrderedGroups.of(sources, [], ["key"])
    weight = get(
        collection_literal(list(cycle), "array<double>"),
        ((col("place") - 1) % len(cycle)).cast("int"),
    )
    return ordered_sources.numbered("place").rows.select(
        "key.source", weight.alias("weight")
    )


def _water_fill(sources: DataFrame, budget_share: float, max_epochs: int) -> DataFrame:
    """Add a ``target`` word count, proportional to weight for every source below its cap.

    Capping a source raises the water level for the others, which may cap more of them. Each
    iteration is one aggregation over the sources, and the level only rises, so few are needed.
    """
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    level, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap < weight * level
        total_words, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(cap, weight * level))
        level = (budget_share * total_words - capped_words) / uncapped_weight
        prev_n_capped = n_capped


def _sampling_thresholds(
    doc_sizes: DataFrame, sources: DataFrame, n_sources: int
) -> DataFrame:
    """Find the hash cutoff per source whose sample is closest to its ``missing`` word count.

    Uses radix selection over per-digit word counts to avoid sorting the documents.
    """
    search_state = sources.filter("missing > 0").selectExpr(
        "key", "missing", "0L AS prefix"
    )
    cumulative_window = Window.partitionBy("key").orderBy("prefix")
    for shift in range((_DIGITS - 1) * _DIGIT_BITS, -1, -_DIGIT_BITS):
        search_state = materialize(
            lookup(doc_sizes, search_state, ["key"], "inner", n_sources)
            .filter(shiftright("draw", shift + _DIGIT_BITS) == col("prefix"))
            .groupBy("key", "missing", shiftright("draw", shift).alias("prefix"))
            .agg(F.sum("size").alias("words"))
            .withColumn(
                "missing",
                col("missing") - F.sum("words").over(cumulative_window) + col("words"),
            )
            .filter("missing >= 0 AND missing < words")
        )
    return search_state.selectExpr(
        "key", "prefix + int(2 * missing >= words) AS cutoff"
    )


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Compute how many copies of each document go into the mixture.

    The budget, ``budget_share`` times the total word count, is split in proportion to the
    ``weight`` of each ``source`` in ``weights``. Targets are capped at ``max_epochs`` times the
    source's size; the excess is redistributed by weight, and is left unused once all sources are
    capped. Adds or overwrites the columns ``size`` (word count), ``source_size``, ``target``,
    ``copies`` and ``taken`` (size times copies). Each source's sampled word count is within half a
    document of its target, and the result is deterministic.

    Null or blank texts have size 0, and long texts are not truncated. Null is treated as its own
    source. A source with no words or without a positive, finite weight gets no copies; multiple
    weights for a source are summed. Rows with the same id (or a null id) and text all count, and
    are sampled as one document, as are any rows whose hashes collide. A document that the target
    splits exactly in half is included. Empty input returns an empty DataFrame.
    """
    doc_sizes = materialize(
        docs.select(
            _source_key().alias("key"),
            _word_count().alias("size"),
            _sampling_hash(seed).alias("draw"),
        )
    )
    keyed_weights = weights.select(
        _source_key().alias("key"), col("weight").cast("double")
    )
    valid_weights = keyed_weights.filter("weight > 0 AND weight < double('inf')")
    sources = materialize(
        doc_sizes.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(
            valid_weights.groupBy("key").agg(F.sum("weight").alias("weight")),
            "key",
            "left",
        )
        .fillna({"weight": 0.0})
    )
    n_sources = sources.count()
    sources = (
        _water_fill(sources, budget_share, max_epochs)
        .withColumn(
            "epochs", expr("bigint(round(target)) div greatest(source_size, 1)")
        )
        .withColumn("missing", expr("bigint(round(target)) - epochs * source_size"))
    )

    key_col = unique_column_name(docs, "key")
    plan_col = unique_column_name(docs, "plan")
    plans = materialize(
        sources.join(_sampling_thresholds(doc_sizes, sources, n_sources), "key", "left")
        .fillna({"cutoff": 0})
        .select("key", struct("source_size", "target", "epochs", "cutoff"))
        .toDF(key_col, plan_col)
    )
    plan = col(plan_col)
    output_columns = {
        "size": _word_count(),
        "source_size": plan.source_size,
        "target": plan.target,
        "copies": plan.epochs + (_sampling_hash(seed) < plan.cutoff).cast("int"),
    }
    joined = lookup(
        docs.withColumn(key_col, _source_key()), plans, [key_col], table_rows=n_sources
    )
    planned = joined.withColumns(output_columns).drop(key_col, plan_col)
    return planned.withColumn("taken", expr("size * copies"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Return each row of ``docs`` unchanged, repeated by its ``copies`` from ``plan_mixture``."""
    packed = docs.select("doc_id", "text", "source", struct("*").alias("row"))
    planned = plan_mixture(packed, weights, budget_share, max_epochs, seed)
    return planned.select(inline(array_repeat("row", col("copies").cast("int"))))
