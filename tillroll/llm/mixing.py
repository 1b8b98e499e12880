"""Sample a corpus to meet target token proportions by source, language and topic simultaneously.

Token counts are aggregated into cells, one per combination of levels. Iterative proportional
fitting, or raking (Deming and Stephan, 1940), scales the cell weights to each marginal in turn until
convergence. A cell's weight, capped at 1, is the sampling probability of its documents.

Only built-in Spark functions are used. Cells are never collected to the driver, so this scales to
millions of sources. The documents are not shuffled as long as the number of cells is small.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.corpus import column, text_or_empty
from tillroll.operators.joins import join_lookup
from tillroll.workspace import IntermediateTable, limit_partitions, materialise

logger = logging.getLogger(__name__)

# If more than this fraction of the error remains after an iteration, the targets conflict.
_STALL_RATIO = 0.98
_SAMPLING_RESOLUTION = 1 << 53


@dataclass(frozen=True)
class Marginal:
    """Target token proportions for the values of a column. Null is treated as the empty string.

    Attributes:
        weights: the relative share of each value; unlisted values are not sampled.
        exponent: if no weights are given, a value's share is proportional to its token count raised
            to this power. 1 preserves the original distribution, and 0 makes it uniform.
    """

    column: str
    weights: Mapping[str, float] | None = None
    exponent: float = 1.0

    def level(self) -> Column:
        """Return the column cast to string, with nulls replaced by the empty string."""
        return F.coalesce(column(self.column).cast("string"), F.lit(""))

    def share(self, level: Column, token_count: Column) -> Column:
        """Return the unnormalised target share of a level with the given token count."""
        if self.weights is None:
            return F.pow(token_count, self.exponent)
        shares = [float(share) for share in self.weights.values()]
        share_by_level = F.map_from_arrays(F.lit(list(self.weights)), F.lit(shares))
        return F.coalesce(F.try_element_at(share_by_level, level), F.lit(0.0))


def mix_documents(
    documents: DataFrame,
    marginals: Sequence[Marginal],
    keep: float,
    tokens_col: str = "n_tokens",
    tolerance: float = 1e-3,
    seed: int = 0,
) -> DataFrame:
    """Add a calibrated sampling ``probability`` and a ``selected`` flag to each row.

    Sampling is without replacement: a level with too few tokens for its target is included in full,
    and the shortfall is redistributed to the other levels. If the marginals conflict, the last one
    takes precedence and a warning is logged.

    The random value depends only on ``doc_id`` and the seed, so it is stable across task retries.
    Duplicate rows get the same value, as do all rows with a null id. Null or negative token counts
    are treated as 0; such documents are sampled at their cell's rate, or never if the cell has no
    tokens.

    Args:
        keep: the expected fraction of all tokens to include in the sample.
        tolerance: the maximum deviation of a level from its target, as a fraction of the sample's
            tokens.
    """
    if not 0 < keep <= 1 or not marginals:
        raise ValueError(
            "Give at least one marginal, and a share to keep above 0 and up to 1"
        )
    levels = [
        marginal.level().alias(f"level_{i}") for i, marginal in enumerate(marginals)
    ]
    level_cols = [f"level_{i}" for i in range(len(marginals))]
    token_count = F.greatest(column(tokens_col).cast("double"), F.lit(0.0)).alias(
        "tokens"
    )
    cells = (
        documents.select(*levels, token_count)
        .groupBy(*level_cols)
        .agg(F.sum("tokens").alias("tokens"))
    )
    cell_table = IntermediateTable(cells, tokens=F.sum("tokens"), count=F.count("*"))
    budget = keep * (cell_table.measures["tokens"] or 0.0)
    num_cells = cell_table.measures["count"]

    target_cells = _with_targets(
        limit_partitions(cell_table.rows, num_cells), marginals, budget
    )
    fitted = _rake(target_cells, num_cells, len(level_cols), tolerance * budget)
    rates = fitted.select(*level_cols, F.least("weight", F.lit(1.0)).alias("rate"))
    row = F.struct(
        *map(column, documents.drop("probability", "selected").columns)
    ).alias("row")
    probability = F.coalesce("rate", F.lit(0.0))
    random_value = (
        F.pmod(
            F.xxhash64(F.lit("mix"), F.lit(seed), "row.doc_id"),
            F.lit(_SAMPLING_RESOLUTION),
        )
        / _SAMPLING_RESOLUTION
    )
    return join_lookup(documents.select(row, *levels), rates, level_cols).select(
        "row.*",
        probability.alias("probability"),
        (random_value < probability).alias("selected"),
    )


def word_count() -> Column:
    """Count the words in ``text`` to approximate its token count without a tokenizer."""
    return F.regexp_count(text_or_empty(), F.lit(r"\S+")).cast("long")


def keyword_topic(num_topics: int = 8, min_letters: int = 8) -> Column:
    """Derive a topic by hashing each text's most frequent long word, for corpora without topics.

    Ties are broken by hash value. The topic is null if the text has no long words.
    """
    words = F.regexp_extract_all(
        text_or_empty(), F.lit(rf"\p{{L}}{{{min_letters},}}"), 0
    )
    hashes = F.sort_array(F.transform(words, lambda word: F.xxhash64(F.lower(word))))

    def make_state(
        word: Column, run_length: Column, top_word: Column, top_count: Column
    ) -> Column:
        return F.struct(
            word.alias("word"),
            run_length.alias("run"),
            top_word.alias("best"),
            top_count.alias("longest"),
        )

    def update_state(acc: Column, word: Column) -> Column:
        run_length = F.when(word == acc.word, acc.run + 1).otherwise(1)
        top_word = F.when(run_length > acc.longest, word).otherwise(acc.best)
        return make_state(
            word, run_length, top_word, F.greatest(run_length, acc.longest)
        )

    null_hash = F.lit(None).cast("long")
    keyword = F.aggregate(
        hashes, make_state(null_hash, F.lit(0), null_hash, F.lit(0)), update_state
    ).best
    return F.pmod(keyword, F.lit(num_topics)).cast("int")


def _with_targets(
    cells: DataFrame, marginals: Sequence[Marginal], budget: float
) -> DataFrame:
    """Keep cells with positive token counts and shares, and add the token target of each level."""
    token_count = F.col("tokens")
    cells = cells.filter(token_count > 0)
    for i, marginal in enumerate(marginals):
        cells = cells.filter(marginal.share(F.col(f"level_{i}"), token_count) > 0)

    exploded_levels = F.posexplode(
        F.array(*(f"level_{i}" for i in range(len(marginals))))
    )
    shares = F.array(
        *(marginal.share(F.col("level"), token_count) for marginal in marginals)
    )
    levels = materialise(
        cells.select(exploded_levels.alias("axis", "level"), "tokens")
        .groupBy("axis", "level")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("share", shares[F.col("axis")])
    )
    for i, scale in enumerate(_tokens_per_share(levels, len(marginals), budget)):
        target = F.least(token_count, scale * F.col("share")).alias(f"target_{i}")
        targets = levels.filter(F.col("axis") == i).select(
            F.col("level").alias(f"level_{i}"), target
        )
        cells = cells.join(targets, f"level_{i}")
    return materialise(cells)


def _tokens_per_share(levels: DataFrame, num_axes: int, budget: float) -> list[float]:
    """Find each marginal's scale factor to fill the budget, capping levels at their token count."""
    scales, prev_exhausted = [0.0] * num_axes, -1
    while True:
        is_exhausted = F.col("tokens") <= F.lit(scales)[F.col("axis")] * F.col("share")
        axis_totals = levels.groupBy("axis").agg(
            F.count_if(is_exhausted).alias("exhausted"),
            F.sum(F.when(is_exhausted, F.col("tokens")).otherwise(0.0)).alias("given"),
            F.sum(F.when(~is_exhausted, F.col("share"))).alias("open_shares"),
        )
        rows = axis_totals.collect()
        num_exhausted = sum(row.exhausted for row in rows)
        if num_exhausted <= prev_exhausted:
            return scales
        prev_exhausted = num_exhausted
        for row in rows:
            if row.open_shares:
                scales[row.axis] = (budget - row.given) / row.open_shares


def _rake(
    cells: DataFrame, num_cells: int, num_axes: int, tolerance: float
) -> DataFrame:
    """Fit weights until all levels are within ``tolerance`` tokens of target or progress stalls."""
    cells = cells.withColumn("weight", F.lit(0.5))
    prev_error = inf
    while True:
        cells = limit_partitions(cells, num_cells).withColumn("gap", F.lit(0.0))
        for axis in range(num_axes):
            cells = _scale_to_marginal(cells, axis)
        cell_table = IntermediateTable(
            limit_partitions(cells, num_cells), gap=F.max("gap")
        )
        cells = cell_table.rows
        max_error = cell_table.measures["gap"] or 0.0
        if max_error <= tolerance:
            return cells
        if max_error > _STALL_RATIO * prev_error:
            logger.warning(
                "The marginals cannot all be met; one is off by %.0f tokens", max_error
            )
            return cells
        prev_error = max_error


def _scale_to_marginal(cells: DataFrame, axis: int) -> DataFrame:
    weight = F.col("weight")
    sampled_tokens = F.col("drawn")
    target = F.col("target")
    level_totals = cells.groupBy(f"level_{axis}").agg(
        F.sum(F.col("tokens") * F.least(weight, F.lit(1.0))).alias("drawn"),
        F.sum(F.when(weight < 1, F.col("tokens") * weight)).alias("open"),
        F.max(f"target_{axis}").alias("target"),
    )
    # Fully sampled cells cannot contribute more tokens, so the rest must cover the shortfall.
    growth_factor = F.coalesce(
        1 + F.try_divide(target - sampled_tokens, F.col("open")), F.lit(1.0)
    )
    factors = level_totals.select(
        f"level_{axis}",
        F.when(sampled_tokens > target, target / sampled_tokens)
        .otherwise(growth_factor)
        .alias("factor"),
        F.abs(target - sampled_tokens).alias("off_by"),
    )
    return (
        cells.join(factors, f"level_{axis}")
        .withColumns(
            {"weight": weight * F.col("factor"), "gap": F.greatest("gap", "off_by")}
        )
        .drop("factor", "off_by")
    )
