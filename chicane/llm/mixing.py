"""Resample sources to target weights by entropy balancing, using DataFrame operations only.

Each document gets a sampling *rate*, its expected number of copies. The rates minimize relative entropy from
one copy per document, subject to each source's token target and a cap on copies. They have the form
``min(max_copies, exp(tilt * size))``, with one Lagrange multiplier (the tilt) per source, found by Newton's
method on the convex dual. Downsampling and upsampling therefore mostly affect a source's long documents, which
keeps as many documents as possible close to one copy.

All state is kept in tables, so any number of sources is supported. Text is only shuffled if the per-source
table is too large to broadcast.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chicane.llm.joins import unwrap_rows, wrap_rows
from chicane.llm.workspace import Workspace, materialize_output
from chicane.operators.keyed import BROADCAST_ROWS, Lookup

MAX_COPIES = 3
_MAX_STEPS = 100
# Large enough that exp(tilt) exceeds any cap on copies and exp(-tilt) underflows to zero.
_EXTREME_TILT = 1000.0


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace. Return 0 for null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def _allocate_targets(
    sources: DataFrame, token_fraction: float, max_copies: int
) -> DataFrame:
    """Allocate the token budget by weight, capping each source and redistributing the excess (water-filling)."""
    max_tokens = F.col("source_size") * float(max_copies)
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = max_tokens <= weight * level
        sums = (
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_tokens)),
            F.sum(F.when(~is_capped, weight)),
        )
        total_tokens, capped_tokens, uncapped_weight = sources.agg(*sums).first()
        if (
            not uncapped_weight
            or (
                next_level := (total_tokens * token_fraction - (capped_tokens or 0))
                / uncapped_weight
            )
            <= level
        ):
            return sources.withColumn(
                "target", F.least(max_tokens, weight * level)
            ).drop("weight")
        level = next_level


def _sampling_rate(max_copies: int) -> Column:
    return F.least(F.exp(F.col("tilt") * F.col("size")), F.lit(float(max_copies)))


def _newton_step(histogram: DataFrame, state: Lookup, max_copies: int) -> DataFrame:
    """Apply one Newton step to each unconverged tilt. Sources are disjoint, so the dual's Hessian is diagonal.

    The step uses the logarithm of the constraint, which is nearly linear in the tilt. It falls back to bisection
    if it would leave the bracket ``(low, high)`` established by earlier steps.
    """
    rate = _sampling_rate(max_copies)
    tokens = rate * F.col("size") * F.col("count")
    curvature = F.when(rate < max_copies, tokens * F.col("size"))
    moments = (
        state.join_to(histogram, "inner", ["size"])
        .groupBy(*state.rows.columns)
        .agg(F.sum(tokens).alias("taken"), F.sum(curvature).alias("curvature"))
    )
    tilt = F.col("tilt")
    expected_tokens = F.col("taken")
    target = F.col("target")
    converged = F.abs(expected_tokens - target) <= F.greatest(
        F.lit(0.25), target * 1e-6
    )
    low = F.when(expected_tokens < target, tilt).otherwise(F.col("low"))
    high = F.when(expected_tokens > target, tilt).otherwise(F.col("high"))
    candidate = tilt + F.try_divide(
        F.log(F.try_divide(target, expected_tokens)) * expected_tokens,
        F.col("curvature"),
    )
    next_tilt = (
        F.when(converged, tilt)
        .when((candidate > low) & (candidate < high), candidate)
        .otherwise((low + high) / 2)
    )
    return moments.withColumns(
        {"tilt": next_tilt, "low": low, "high": high, "settled": converged}
    ).drop("taken", "curvature")


def _solve_tilts(
    histogram: DataFrame, targets: DataFrame, max_copies: int, workspace: Workspace
) -> Lookup:
    ratio = F.try_divide("target", "source_size")
    initial_values = {
        "tilt": F.when(ratio >= max_copies, _EXTREME_TILT)
        .when(ratio == 0, -_EXTREME_TILT)
        .otherwise(0.0),
        "low": F.least(F.log(ratio), F.lit(0.0)) - 1,
        "high": F.lit(math.log(max_copies) + 1),
    }
    state = Lookup.counted(targets.withColumns(initial_values), ["stratum"])
    for _ in range(_MAX_STEPS):
        updated = _newton_step(histogram, state, max_copies).coalesce(
            state.size // BROADCAST_ROWS + 1
        )
        state = Lookup(workspace.table(updated), state.key, state.size)
        if state.rows.filter("NOT settled").isEmpty():
            return Lookup(
                state.rows.drop("low", "high", "settled"), state.key, state.size
            )
    raise ArithmeticError(f"the tilts did not settle in {_MAX_STEPS} steps")


def _with_priority(df: DataFrame, max_copies: int) -> DataFrame:
    """Add ``rate`` and its Pareto sampling ``priority``. Lower priorities round up first; 1 never rounds up."""
    fraction, draw = F.col("rate") % 1, F.col("draw")
    odds = draw * (1 - fraction)
    return df.withColumn("rate", _sampling_rate(max_copies)).withColumn(
        "priority", odds / (odds + fraction * (1 - draw))
    )


def _priority_cutoffs(
    document_sizes: DataFrame, tilts: Lookup, max_copies: int, workspace: Workspace
) -> DataFrame:
    """Find, for each source, the priority below which rates must round up to get closest to the target.

    A source's ``n`` documents are aggregated into about ``sqrt(n)`` priority bands, so only the band in which
    the target is reached needs sorting.
    """
    df = _with_priority(tilts.join_to(document_sizes, "inner", ["draw"]), max_copies)
    num_bands = F.pow(F.lit(2), F.ceil(F.log2("documents") / 2))
    df = df.withColumn(
        "band_end",
        F.least((F.floor(F.col("priority") * num_bands) + 1) / num_bands, F.lit(1.0)),
    )
    optional_tokens = F.sum(
        F.when(F.col("priority") < 1, F.col("size")).otherwise(0)
    ).alias("optional")

    source_window = Window.partitionBy("stratum")
    shortfall = F.greatest(
        F.col("target") - F.sum("certain").over(source_window), F.lit(0.0)
    )
    cutoff_bands = (
        df.groupBy("stratum", "target", "band_end")
        .agg(optional_tokens, F.sum(F.floor("rate") * F.col("size")).alias("certain"))
        .withColumn(
            "wanted",
            shortfall
            - F.sum("optional").over(source_window.orderBy("band_end"))
            + F.col("optional"),
        )
        .filter("wanted >= 0")
        .groupBy("stratum")
        .agg(F.max("band_end").alias("band_end"), F.min("wanted").alias("wanted"))
    )
    cutoff_bands = Lookup(
        workspace.table(cutoff_bands), ["stratum", "band_end"], tilts.size
    )
    exceeds_target = F.sum("optional").over(source_window.orderBy("priority")) - F.col(
        "optional"
    ) / 2 > F.col("wanted")
    return (
        cutoff_bands.join_to(df, "inner", ["draw"])
        .groupBy("stratum", "band_end", "wanted", "priority")
        .agg(optional_tokens)
        .withColumn(
            "cutoff",
            F.when(exceeds_target, F.col("priority")).otherwise(F.col("band_end")),
        )
        .groupBy("stratum")
        .agg(F.min("cutoff").alias("cutoff"))
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    token_fraction: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 1,
) -> DataFrame:
    """Add ``size``, the source's ``source_size`` and ``target``, the sampling ``rate``, and integer ``copies``.

    ``weights`` has ``source`` and ``weight`` columns. A budget of ``token_fraction`` of all tokens is split by
    weight, with each source capped at ``max_copies`` times its size. ``size`` is a document's token count and
    defaults to its word count. Rates are rounded down or up so that each source is within half a document of
    its target. The result depends on the seed, ids and texts, but not on the partitioning.

    Null is treated as a regular source. A source without a positive weight gets no tokens, and multiple weights
    for a source are summed. A null or negative size counts as 0, and such a document keeps one copy. Duplicate
    rows (same id and text) all count and are rounded together, as if they were one longer document.
    """
    if max_copies < 1 or token_fraction < 0:
        raise ValueError(
            "max_copies must be at least 1, and share must not be negative"
        )
    stratum = F.struct(F.col("source").cast("string").alias("source"))
    size = F.greatest(
        (word_count("text") if size is None else size).cast("long"), F.lit(0)
    )
    draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2.0**52
    df = wrap_rows(documents, stratum=stratum, size=size, draw=draw)
    weights = (
        weights.filter("weight > 0")
        .groupBy(stratum.alias("stratum"))
        .agg(F.sum("weight").alias("weight"))
    )

    with Workspace(documents.sparkSession) as workspace:
        document_sizes = workspace.table(df.drop("row"))
        histogram = workspace.table(document_sizes.groupBy("stratum", "size").count())
        totals = F.sum(F.col("size") * F.col("count")).alias("source_size"), F.sum(
            "count"
        ).alias("documents")
        sources = (
            histogram.groupBy("stratum").agg(*totals).join(weights, "stratum", "left")
        )
        sources = workspace.table(
            sources.withColumn(
                "weight", F.coalesce(F.col("weight").cast("double"), F.lit(0.0))
            )
        )
        tilts = _solve_tilts(
            histogram,
            _allocate_targets(sources, token_fraction, max_copies),
            max_copies,
            workspace,
        )
        plan = materialize_output(
            tilts.rows.join(
                _priority_cutoffs(document_sizes, tilts, max_copies, workspace),
                "stratum",
            ),
            "mix",
        )

    df = _with_priority(
        Lookup(plan, tilts.key, tilts.size).join_to(df, "inner", ["draw"]), max_copies
    )
    copies = F.floor("rate") + (F.col("priority") < F.col("cutoff")).cast("long")
    results = {name: F.col(name) for name in ("size", "source_size", "target", "rate")}
    return unwrap_rows(df, results | {"copies": copies.cast("int")})


def explode_copies(plan: DataFrame) -> DataFrame:
    """Repeat each row from ``plan_mix`` ``copies`` times, adding a zero-based ``copy`` index."""
    return plan.filter("copies > 0").withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )
