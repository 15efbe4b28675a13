"""Places of client addresses, from a table of address ranges that may overlap.

Ranges are cut into blocks of addresses with a common prefix. Such blocks are nested
or apart, so equality joins on prefixes tell which range counts inside and after each
of them. This gives a list of points from which a place holds up to the next point.
Addresses and points are then sorted together, a part of the address space per task,
and each address takes the last point before it. No address meets each range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickbeam.functions.network import address_bits

PLACE = ("country", "region", "city")
# Leading binary digits that addresses sorted by one task have in common.
IPV4_PART, IPV6_PART = 16, 40


def with_bits(rows: DataFrame, **columns: str) -> DataFrame:
    """Add the binary digits of addresses as new columns (name=column of the address).

    They come out of a generator, since Spark would repeat their long expression in every filter on a plain column.
    """
    return rows.select("*", F.inline_outer(F.array(F.struct(*(address_bits(F.col(c)).alias(name) for name, c in columns.items())))))


def with_prefixes(ranges: DataFrame) -> DataFrame:
    """Add ``prefixes``: the fewest that cover all addresses from ``start`` to ``end``, as binary digits."""
    start, end = F.col("start"), F.col("end")
    common = F.coalesce(F.array_min(F.filter(F.sequence(F.lit(1), F.length(start)), lambda i: start.substr(i, F.lit(1)) != end.substr(i, F.lit(1)))) - 1, F.length(start))
    # Blocks grow from the start while it ends in zeros, and from the end while it ends in ones.
    measured = ranges.withColumns({"_common": common, "_first": F.length(F.regexp_replace(start, "0+$", "")), "_last": F.length(F.regexp_replace(end, "1+$", ""))})
    measured = measured.withColumns({"_low": F.greatest("_first", F.col("_common") + 1), "_high": F.greatest("_last", F.col("_common") + 1)})

    def beside(bits: Column, upto: str, digit: str, other: str) -> Column:
        places = F.when(F.col(upto) >= F.col("_common") + 2, F.sequence(F.col("_common") + 2, F.col(upto))).otherwise(F.array().cast("array<int>"))
        return F.transform(F.filter(places, lambda i: bits.substr(i, F.lit(1)) == digit), lambda i: F.concat(F.left(bits, i - 1), F.lit(other)))

    prefixes = F.when((F.col("_first") <= F.col("_common")) & (F.col("_last") <= F.col("_common")), F.array(F.left(start, F.col("_common")))).otherwise(
        F.concat(F.array(F.left(start, F.col("_low")), F.left(end, F.col("_high"))), beside(start, "_low", "0", "1"), beside(end, "_high", "1", "0")))
    return measured.withColumn("prefixes", prefixes).drop("_common", "_first", "_last", "_low", "_high")


def place_points(ranges: DataFrame) -> DataFrame:
    """Points of the address space (``bits``) from which ``place`` holds up to the next one; null for none.

    Of several ranges around an address, the one with the highest start counts, then the
    lowest end, then the lowest ``range_id``. Broken ranges cover nothing.
    """
    bounds = with_bits(ranges, start="start_ip", end="end_ip").select("start", "end", "range_id", F.struct(*PLACE).alias("place"))
    sound = bounds.where((F.length("start") == F.length("end")) & (F.col("start") <= F.col("end")))
    single = sound.groupBy("start", "end").agg(F.min_by("place", "range_id").alias("place"))
    preferred = F.struct("start", F.translate("end", "01", "10").alias("end"), "place")
    # An outer explode, though no range lacks prefixes: a plain one adds a filter on them that Spark
    # pushes down to the scan, where it works all digits out again for each step.
    blocks = (with_prefixes(single).select(F.length("start").alias("digits"), preferred.alias("own"), F.explode_outer("prefixes").alias("prefix"))
              .groupBy("digits", "prefix").agg(F.max("own").alias("own")))
    sizes = blocks.groupBy("digits").agg(F.collect_set(F.length("prefix")).alias("sizes"))
    wider = F.transform(F.filter("sizes", lambda x: x < F.length("prefix")), lambda x: F.left(F.col("prefix"), x))
    around = blocks.select("digits", F.col("prefix").alias("outer"), F.col("own").alias("outer_own"))
    nested = (blocks.join(sizes, "digits").select("digits", "prefix", "own", F.explode_outer(wider).alias("outer"))
              .join(around, ["digits", "outer"], "left")
              .groupBy("digits", "prefix").agg(F.max("own").alias("own"), F.max("outer_own").alias("after")))
    size = F.length("prefix")
    begins = F.struct(F.lit(0).alias("kind"), (-size).alias("size"), F.coalesce(F.greatest("own", "after"), "own")["place"].alias("place"))
    ends = F.struct(F.lit(1).alias("kind"), size.alias("size"), F.col("after.place").alias("place"))
    following = F.when(F.contains("prefix", F.lit("0")), F.regexp_replace("prefix", "01*$", "1"))
    points = nested.select("digits", F.explode(F.array(F.struct(F.col("prefix").alias("at"), begins.alias("found")),
                                                       F.struct(following.alias("at"), ends.alias("found")))).alias("point"))
    # The narrowest block that begins at a point counts, or else the widest one that ended before it.
    return (points.where("point.at is not null")
            .groupBy(F.rpad("point.at", F.col("digits"), F.lit("0")).alias("bits"))
            .agg(F.min("point.found")["place"].alias("place")))


def find_places(addresses: DataFrame, ranges: DataFrame) -> DataFrame:
    """The ``place`` of each distinct address in ``bits``; null outside all ranges."""
    known = place_points(ranges).select("bits", F.struct("place").alias("point"))
    both = addresses.where("bits is not null").select("bits").distinct().withColumn("point", F.lit(None).cast(known.schema["point"].dataType)).unionByName(known)
    digits = F.length("bits")
    part = F.left("bits", F.when(digits == 32, IPV4_PART).otherwise(IPV6_PART))
    both = both.select("*", digits.alias("digits"), part.alias("part")).repartition("digits", "part")
    within = Window.partitionBy("digits", "part").orderBy("bits", F.col("point").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("digits").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (both.groupBy("digits", "part").agg(F.max(F.when(F.col("point").isNotNull(), F.struct("bits", "point"))).alias("last"))
               .select("digits", "part", F.last("last.point", ignorenulls=True).over(before).alias("carried")))
    found = both.withColumn("found", F.last("point", ignorenulls=True).over(within)).where("point is null")
    return found.join(carried, ["digits", "part"]).select("bits", F.coalesce("found", "carried")["place"].alias("place"))


def with_places(rows: DataFrame, ranges: DataFrame, addresses: DataFrame | None = None) -> DataFrame:
    """Add ``country``, ``region`` and ``city`` of each row's ``ip``; '' where unknown.

    ``addresses`` (with ``ip``) may name the same addresses, or more, at less cost than ``rows``.
    """
    named = with_bits((rows if addresses is None else addresses).select("ip").distinct(), bits="ip")
    found = find_places(named, ranges).withColumnRenamed("bits", "_bits")
    joined = with_bits(rows, _bits="ip").join(found, "_bits", "left")
    return joined.withColumns({c: F.coalesce(F.col("place")[c], F.lit("")) for c in PLACE}).drop("_bits", "place")
