"""Where visitors click on a page and how far down they scroll."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickbeam.operators.scope import keys_or_default

DEPTHS = (25, 50, 75, 100)


def page_heatmaps(ev: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Clicks per element and visits per scroll depth of every page, by device.

    A page is a stored path on one device type. ``share`` is in percent: of the page's
    clicks, or of its visits. Every page has a row for each depth. Repeated rows count once.
    """
    page = [*keys_or_default(by), "path", "device"]
    props, numbers = F.col("props_string"), F.col("props_number")
    named = lambda key: F.when(props[key] != "", props[key])
    known = lambda key: F.when(~F.isnan(numbers[key]), numbers[key])
    rows = ev.where(F.col("event_name").isin("page_view", "click", "scroll_depth")).withColumn(
        "device", F.when(F.col("ua_device_type") != "", F.col("ua_device_type")).otherwise("unknown"))

    clicks = (rows.where("event_name = 'click'").select(*page, "event_id", F.coalesce(named("button_id"), named("element_text"), F.lit("")).alias("cell"))
              .dropDuplicates(["event_id"]).groupBy(*page, "cell").agg(F.count(F.lit(1)).alias("count")))
    totals = clicks.groupBy(*page).agg(F.sum("count").alias("total"))
    clicked = clicks.join(totals, page).select(*page, F.lit("click").alias("heatmap_type"), "cell", "count", "total")

    depth = F.when(F.col("event_name") == "scroll_depth", F.coalesce(F.col("scroll_depth").cast("double"), known("scroll_depth"), known("depth")))
    visits = rows.groupBy(*page, "anon_id", "session_id").agg(F.max(depth).alias("depth"))
    reached = visits.groupBy(*page).agg(F.count(F.lit(1)).alias("total"), *(F.count_if(F.col("depth") >= d).alias(f"to_{d}") for d in DEPTHS))
    cells = F.array(*(F.struct(F.lit(str(d)).alias("cell"), F.col(f"to_{d}").alias("count")) for d in DEPTHS))
    scrolled = reached.select(*page, F.lit("scroll").alias("heatmap_type"), F.inline(cells), "total")
    return clicked.unionByName(scrolled).withColumn("share", 100.0 * F.col("count") / F.col("total")).drop("total")
