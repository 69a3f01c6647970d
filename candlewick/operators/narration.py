"""Batch commentary from a caller-supplied language model.

The model is a function from a pandas DataFrame of prompts (with the trend
columns) to a Series of reply texts, called once per Arrow batch inside
``mapInPandas``; hosting the model is the caller's concern. A batch that fails
is halved until the failing prompts stand alone. A reply that is missing, empty
or failed keeps the pair's previous narrative.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.resource import ResourceProfile
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.operators.commentary import sentiment_of
from candlewick.session import materialize, ship_package

logger = logging.getLogger(__name__)

Model = Callable[[pd.DataFrame], pd.Series]

_REPLY_SCHEMA = T.StructType([T.StructField("pair", T.StringType()), T.StructField("reply", T.StringType())])


def rule_based_model(prompts: pd.DataFrame) -> pd.Series:
    """A deterministic commentator: describes the trend and the best match
    and ends with the sentiment line the decision layer reads."""
    def one(r) -> str:
        mood = {"rising": "Bullish", "falling": "Bearish"}.get(r.direction, "Neutral")
        match = (f" The closest historical pattern scores {r.top_similarity:.4f}." if r.has_match
                 else " No similar historical pattern was found.")
        return (f"{r.pair} trades at {r.current:,.2f}, {r.change_pct:+.3f}% over 15 minutes ({r.direction})."
                f"{match}\n\nSentiment: {mood}")
    return pd.Series([one(r) for r in prompts.itertuples(index=False)], index=prompts.index, dtype=object)


def _replies(model: Model, prompts: pd.DataFrame) -> list[str | None]:
    """One reply per prompt. Only prompts beside a failing one are sent again."""
    try:
        replies = list(model(prompts))
        if len(replies) != len(prompts):
            raise ValueError(f"{len(replies)} replies to {len(prompts)} prompts")
        return replies
    except Exception as failure:  # whatever the model raises, the other prompts go on
        if len(prompts) == 1:
            logger.warning("no narrative for %s: %s", prompts["pair"].iloc[0], failure)
            return [None]
        half = len(prompts) // 2
        return _replies(model, prompts.iloc[:half]) + _replies(model, prompts.iloc[half:])


def _call(model: Model):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"pair": batch["pair"].to_numpy(),
                                    "reply": pd.Series(_replies(model, batch), dtype=object)})
    return run


def generate_narratives(prompts: DataFrame, previous: DataFrame, model: Model, as_of, model_name: str,
                        workers: ResourceProfile | None = None) -> DataFrame:
    """A narrative per pair: the model's reply to its prompt when usable,
    else the pair's previous narrative. ``workers`` asks the cluster for
    executors that suit the model, such as some with a GPU."""
    ship_package(prompts.sparkSession)
    # Written once: replies can differ from call to call, and are read twice below.
    replies = materialize(prompts.mapInPandas(_call(model), _REPLY_SCHEMA, profile=workers))
    fresh = (replies.where(F.col("reply").isNotNull() & (F.col("reply") != ""))
             .select("pair", F.col("reply").alias("narrative"), F.lit(as_of).cast("timestamp").alias("timestamp"),
                     F.lit("generated").alias("origin"), F.lit(model_name).alias("model")))
    kept = (previous.join(fresh.select("pair"), "pair", "left_anti")
            .select("pair", "narrative", F.col("completed_at").alias("timestamp"), F.lit("previous").alias("origin"),
                    F.lit(None).cast("string").alias("model")))
    return fresh.unionByName(kept).withColumn("sentiment", sentiment_of(F.col("narrative")))
