"""Per-project event sampling with a stable hash, so reruns keep the same events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickbeam.functions.hashing import unit_draw
from clickbeam.schema import DEFAULT_SAMPLE_RATE


def sample_flag(ev: DataFrame, settings: DataFrame, seed: str = "42") -> DataFrame:
    """Add ``kept``: u(event_id) < the project's sample rate (1.0 without settings).

    Copies of an event share its id and are kept or dropped together.
    Counts are not scaled back up.
    """
    rates = settings.select("project_id", "sample_rate")
    u = unit_draw(F.lit(f"{seed}:sample:"), F.col("event_id"))
    rate = F.coalesce(F.col("sample_rate"), F.lit(DEFAULT_SAMPLE_RATE).cast("decimal(5,4)"))
    return (ev.join(rates, "project_id", "left")
            .withColumn("kept", u < rate.cast("double")).drop("sample_rate"))


def sample_events(ev: DataFrame, settings: DataFrame, seed: str = "42") -> DataFrame:
    """Keep each event with its project's sample rate."""
    return sample_flag(ev, settings, seed).where("kept").drop("kept")
