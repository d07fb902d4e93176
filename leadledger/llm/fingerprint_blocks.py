"""Finding 64-bit fingerprints that differ in few bits.

For a radius of r bits a fingerprint is cut into r + 2 blocks. The differing bits touch at most
r of them, so close fingerprints agree in two others: there is one table for each
choice of two blocks, keyed by them, and only rows with the same key are compared.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def key_masks(radius: int) -> list[int]:
    """The bits that each table's key keeps."""
    if not 0 <= radius <= 62:
        raise ValueError("the radius must be from 0 to 62 bits")
    edges = [64 * i // (radius + 2) for i in range(radius + 3)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [_signed(a | b) for a, b in combinations(blocks, 2)]


_FLIPS = [0, *(_signed(1 << i) for i in range(64))]


def differing_bits(a: Column, b: Column) -> Column:
    """Hamming distance of two fingerprints kept as bigint."""
    return F.bit_count(a.bitwiseXOR(b))


def _shared_keys(prints: DataFrame, radius: int) -> DataFrame:
    """``prints`` once for each ``table`` and ``key`` that they share with others, and its ``rows``."""
    keyed = prints.select(
        "id", "fingerprint",
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in key_masks(radius)]))
        .alias("table", "key"))
    sizes = keyed.groupBy("table", "key").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    return keyed.join(sizes, ["table", "key"])


def _places(prints: DataFrame, bits: int) -> DataFrame:
    """Each row of ``prints`` with every ``place`` that differs from its fingerprint in up to ``bits`` bits."""
    places = prints.withColumn("place", F.col("fingerprint"))
    for step in range(bits):
        places = places.withColumn("flip", F.explode(F.array(*[F.lit(f).cast("bigint") for f in _FLIPS])))
        places = places.withColumn("place", F.col("place").bitwiseXOR(F.col("flip"))).drop("flip")
        places = places.distinct() if step else places
    return places


def near_pairs(prints: DataFrame, radius: int = 2, crowd: int = 64) -> DataFrame:
    """All pairs of fingerprints that differ in 1 to ``radius`` bits, each pair once.

    ``prints`` has one row per distinct fingerprint: ``id`` and ``fingerprint`` (bigint). The result
    has both fingerprints, ``left`` below ``right``, and their ids, ``left_id`` and ``right_id``.

    Keys with up to ``crowd`` rows are joined with themselves. In larger ones most rows may be far
    from each other, so there each fingerprint visits the places within half the radius, and
    only those that meet are compared. No pair is lost, and for even radii none is compared
    in vain. A place costs 65 times more rows with every two bits of radius.
    """
    shared = _shared_keys(prints, radius)
    few = shared.where(F.col("rows") <= crowd)
    many = shared.where(F.col("rows") > crowd).select("id", "fingerprint").distinct()

    def compared(a: DataFrame, b: DataFrame, on: list[str]) -> DataFrame:
        left, right = F.col("a.fingerprint"), F.col("b.fingerprint")
        return (a.alias("a").join(b.alias("b"), on)
                .where((left < right) & (differing_bits(left, right) <= radius))
                .select(left.alias("left"), right.alias("right"),
                        F.col("a.id").alias("left_id"), F.col("b.id").alias("right_id")))

    met = compared(_places(many, radius // 2), _places(many, (radius + 1) // 2), ["place"])
    return compared(few, few, ["table", "key"]).union(met).distinct()


def near_fingerprints(prints: DataFrame, crowd: int = 64) -> DataFrame:
    """Links ``high``, ``low`` between ids whose fingerprints differ in one or two bits.

    ``prints`` has one row per distinct fingerprint: ``id`` and ``fingerprint`` (bigint).
    Every id is linked to its smallest near id, and ids that are near each other are connected.

    Keys with up to ``crowd`` rows are joined with themselves and each pair is verified. In
    larger ones the number of pairs would grow with the square of the rows. There, each
    fingerprint visits itself and the 64 that differ in one bit: two are near exactly if they
    meet somewhere, at most 65 can meet in one place, and each visitor is linked to the
    smallest. So every row makes a bounded number of others, and no link is lost.
    """
    shared = _shared_keys(prints, 2)
    few = shared.where(F.col("rows") <= crowd)
    a, b = few.alias("a"), few.alias("b")
    pairs = a.join(b, ["table", "key"]).where(
        (F.col("a.id") > F.col("b.id"))
        & (differing_bits(F.col("a.fingerprint"), F.col("b.fingerprint")) <= 2)
    ).select(F.col("a.id").alias("high"), F.col("b.id").alias("low"))

    visits = _places(shared.where(F.col("rows") > crowd).select("id", "fingerprint").distinct(), 1)
    met = visits.groupBy("place").agg(F.collect_list("id").alias("ids")).where(F.size("ids") > 1)
    stars = met.select(F.explode("ids").alias("high"), F.array_min("ids").alias("low"))
    return pairs.union(stars.where("high != low")).distinct()
