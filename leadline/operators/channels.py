"""How channels work over whole journeys: time from first touch to signing, and removal effects."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadline.operators.journeys import PATH_SEPARATOR

START, CONVERTED, LOST = "(start)", "(converted)", "(lost)"


def channel_lag_distribution(mart: DataFrame, width: int = 5) -> DataFrame:
    """Contracts per channel of the first touch and bin of ``width`` days to signing, with their share.

    Contracts without a number of days form a bin of their own.
    """
    start = (F.floor((F.col("days_to_sign") - 1) / width) * width + 1).cast("int")
    bins = (mart.where(F.col("is_first_touch")).groupBy("source", start.alias("bin_start"))
            .agg(F.count(F.lit(1)).alias("contracts")))
    share = F.col("contracts") / F.sum("contracts").over(Window.partitionBy("source"))
    return bins.select("source", "bin_start", (F.col("bin_start") + width - 1).alias("bin_end"), "contracts",
                       share.alias("share"))


def journey_steps(journeys: DataFrame) -> DataFrame:
    """Counts of steps between neighbouring touches of complete journeys, start and end included."""
    end = F.when(F.col("is_converted"), F.lit(CONVERTED)).otherwise(F.lit(LOST))
    touches = F.split("path", f"\\Q{PATH_SEPARATOR}\\E")
    walk = F.concat(F.array(F.lit(START)), touches, F.array(end))
    steps = F.zip_with(F.slice("walk", 1, F.size("walk") - 1), F.slice("walk", 2, F.size("walk") - 1),
                       lambda a, b: F.struct(a.alias("origin"), b.alias("target")))
    return (journeys.where(F.col("is_complete")).select(walk.alias("walk"))
            .select(F.explode(steps).alias("s"))
            .groupBy(F.col("s.origin").alias("origin"), F.col("s.target").alias("target"))
            .agg(F.count(F.lit(1)).alias("steps")))


def removal_effects(steps: pd.DataFrame) -> pd.DataFrame:
    """Removal effect and credited conversions of each channel from the step counts."""
    columns = ["source", "removal_effect", "conversions"]
    sources = sorted(set(steps["origin"]) - {START})
    if not sources:
        return pd.DataFrame(columns=columns)
    counts = steps.pivot(index="origin", columns="target", values="steps").reindex(
        index=[START, *sources], columns=[*sources, CONVERTED, LOST]).fillna(0.0)
    odds = counts.div(counts.sum(axis=1), axis=0)
    between, converts = odds[sources].to_numpy(), odds[CONVERTED].to_numpy()

    def conversion(allowed: np.ndarray) -> float:
        moves = between * allowed
        return float(moves[0] @ np.linalg.solve(np.eye(len(sources)) - moves[1:], converts[1:]))

    total = conversion(np.ones(len(sources)))
    kept = [conversion(np.arange(len(sources)) != i) for i in range(len(sources))]
    effect = np.clip(1 - np.array(kept) / total, 0, 1) if total > 0 else np.zeros(len(sources))
    credit = counts[CONVERTED].sum() * effect / effect.sum() if total > 0 else effect
    return pd.DataFrame({"source": sources, "removal_effect": effect, "conversions": credit}, columns=columns)


def markov_channel_attribution(journeys: DataFrame) -> DataFrame:
    """Conversions credited to channels by the share that would be lost without each.

    Journeys are walks over channels. Spark counts the steps; the equations over the
    channels, a table of at most channels squared rows, are solved in one small task.
    Without any conversion all effects are 0.
    """
    def solve(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tables = list(parts)
        if tables:
            yield removal_effects(pd.concat(tables))

    return journey_steps(journeys).coalesce(1).mapInPandas(
        solve, "source string, removal_effect double, conversions double")
