"""Commentary generation with made-up prompts and models."""

import os
import tempfile
import uuid

from candlewick.operators.annotations import annotation_events
from candlewick.operators.narration import generate_narratives
from helpers import ts

PREVIOUS = "pair string, narrative string, completed_at timestamp"


def narrate(spark, pairs, old):
    """Origin of every pair's narrative, and the size of each call to a made-up model that fails on BAD-USD."""
    calls = tempfile.mkdtemp(prefix="run-")

    def model(prompts):
        with open(os.path.join(calls, uuid.uuid4().hex), "w") as log:
            log.write(str(len(prompts)))
        if "BAD-USD" in set(prompts["pair"]):
            raise RuntimeError("no answer")
        return prompts["pair"] + " is quiet. Sentiment: Neutral"

    prompts = spark.createDataFrame([(p,) for p in pairs], "pair string").coalesce(1)
    previous = spark.createDataFrame([(p, "old", ts("2026-03-02 00:00:00")) for p in old], PREVIOUS)
    rows = generate_narratives(prompts, previous, model, ts("2026-03-03 00:00:00"), "m").collect()
    assert all(r.narrative == f"{r.pair} is quiet. Sentiment: Neutral" for r in rows if r.origin == "generated")
    return {r.pair: r.origin for r in rows}, sorted(int(open(os.path.join(calls, c)).read()) for c in os.listdir(calls))


def test_prompts_are_sent_as_one_batch(spark):
    pairs = [f"P{i}-USD" for i in range(16)]
    assert narrate(spark, pairs, pairs[:2]) == (dict.fromkeys(pairs, "generated"), [16])


def test_only_the_failing_prompt_keeps_its_old_narrative(spark):
    pairs = [f"P{i}-USD" for i in range(15)]
    origins, calls = narrate(spark, [*pairs, "BAD-USD"], ["P0-USD", "BAD-USD"])
    assert origins == {**dict.fromkeys(pairs, "generated"), "BAD-USD": "previous"}
    assert calls == [1, 1, 2, 2, 4, 4, 8, 8, 16]


def test_annotations_hold_whole_narratives(spark):
    text = "calm " * 200 + "end"
    alerts = spark.createDataFrame([], "pair string, timestamp timestamp, match_start timestamp, similarity double, outcome_pct double")
    trades = spark.createDataFrame([], "trade_id string, event_time timestamp, side string, pair string, quantity double, "
                                       "price double, fill_price double")
    replies = spark.createDataFrame([(1, "AAA-USD", None, text), (2, "AAA-USD", None, ""), (3, "AAA-USD", None, None)],
                                    "reply_id long, pair string, completed_at timestamp, reply string")
    assert [r.text for r in annotation_events(alerts, replies, trades).collect()] == [f"AAA-USD: {text}"]
