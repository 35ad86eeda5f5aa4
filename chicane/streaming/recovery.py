"""A recovery drill for the live job: stop it at its most awkward moment, and start it again."""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chicane.sources.topics import Topics
from chicane.streaming.enrichment import run_position_speed
from chicane.streaming.messages import FEEDS
from chicane.streaming.publishing import republish
from chicane.streaming.runner import Sink


class SinkOutage(RuntimeError):
    """The failure that the drill causes."""


def simulate_live_restart(
    messages: DataFrame,
    topics: Topics,
    sink: Sink,
    checkpoint: str,
    stop_share: float = 0.5,
) -> None:
    """Run the live job on recorded messages, with a failure after about ``stop_share`` of them.

    The job first finishes an earlier part. Its next batch then reaches the sink but is not recorded as
    done. The remaining messages are published while it is down, and it resumes from its checkpoint.
    """
    arrival = F.unix_micros("received_at")
    cuts = messages.agg(
        F.percentile_approx(arrival, [stop_share / 2, stop_share])
    ).collect()[0][0] or [0, 0]

    def failing(batch: DataFrame, batch_id: int) -> None:
        sink(batch, batch_id)
        raise SinkOutage("stopped between a batch's write and its completion")

    def deliver(part: DataFrame, to: Sink) -> None:
        republish(part, topics)
        run_position_speed(
            topics.subscribe(*(feed.topic for feed in FEEDS)), to, checkpoint
        )

    deliver(messages.filter(arrival <= cuts[0]), sink)
    try:
        deliver(messages.filter((arrival > cuts[0]) & (arrival <= cuts[1])), failing)
    except StreamingQueryException as failure:
        if SinkOutage.__name__ not in str(failure):
            raise
    deliver(messages.filter(arrival > cuts[1]), sink)
