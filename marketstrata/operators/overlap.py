"""Co-occurrence of members in groups, such as tickers mentioned in the same articles.

A group of k members produces k^2 pairs, so a wide group (one above the size threshold) must not be
expanded unless those pairs are part of the result. Only narrow groups are self-joined directly.
Members with the same set of wide groups form an equivalence class (``kind`` in field and column
names), and wide groups are compared between classes. Both paths give exact results.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstrata.operators.joins import join_on_key, hint_shuffle_join, striped_join
from marketstrata.sources.scratch import materialize

# Groups up to this size are cheap to expand into pairs.
WIDE_GROUP_THRESHOLD = 64

_PAIR_KEY = ["member", "partner"]


def _with_group_sizes(memberships: DataFrame) -> DataFrame:
    # Counting both columns, rather than the rows, lets the two sides of the join share one shuffle.
    sizes = memberships.groupBy("group").agg(F.expr("count(member, group) AS size"))
    return materialize(join_on_key(memberships, hint_shuffle_join(sizes), ["group"]))


def build_memberships(df: DataFrame, member_col: str, group_col: str) -> DataFrame:
    """Return the distinct (``member``, ``group``) pairs with the group's ``size``, which is 0 for a null group."""
    return _with_group_sizes(
        df.select(
            F.col(member_col).alias("member"), F.col(group_col).alias("group")
        ).distinct()
    )


def _count_shared_groups(memberships: DataFrame) -> DataFrame:
    pairs = striped_join(
        memberships, memberships.withColumnRenamed("member", "partner"), "group", "size"
    )
    return pairs.groupBy(*_PAIR_KEY).agg(F.count("*").alias("shared"))


@dataclass(frozen=True)
class Pairing:
    """Co-occurrence counts, stored without a row for each pair in a wide group.

    ``direct`` holds every ``member`` and ``partner`` that share a narrow group, with their total
    number of ``shared`` groups and how many of those are ``wide``. ``kinds`` maps each member of a
    wide group to its equivalence class, with the class's minimum member as ``group`` and the class
    ``size``. ``kind_pairs`` counts the wide groups ``shared`` by each pair of classes, including
    self-pairs. ``kinds`` and ``kind_pairs`` are None if there are no wide groups.
    """

    direct: DataFrame
    kinds: DataFrame | None = None
    kind_pairs: DataFrame | None = None


def build_pairing(
    memberships: DataFrame, wide_threshold: int = WIDE_GROUP_THRESHOLD
) -> Pairing:
    """Build a ``Pairing`` from the output of ``build_memberships``."""
    direct = _count_shared_groups(
        memberships.where(F.col("size").between(2, wide_threshold))
    ).where("member != partner")
    wide_df = memberships.where(F.col("size") > wide_threshold).drop("size")
    if wide_df.isEmpty():
        return Pairing(direct.withColumn("wide", F.lit(0)))

    # Fingerprint each member's set of groups by summing 128-bit digests, to avoid collecting the set.
    hash_halves = (
        F.conv(F.substring(F.md5("group"), start, 16), 16, 10).cast("DECIMAL(20, 0)")
        for start in (1, 17)
    )
    fingerprints = wide_df.groupBy("member").agg(
        F.struct(*map(F.sum, hash_halves)).alias("groups")
    )
    class_ids = fingerprints.groupBy("groups").agg(F.min("member").alias("group"))
    classes = _with_group_sizes(
        join_on_key(fingerprints, hint_shuffle_join(class_ids), ["groups"]).drop(
            "groups"
        )
    )
    representatives = classes.where("member = group").select("member")
    class_pairs = materialize(
        _count_shared_groups(
            _with_group_sizes(
                wide_df.join(hint_shuffle_join(representatives), "member", "left_semi")
            )
        )
    )

    for side in _PAIR_KEY:
        direct = join_on_key(
            direct,
            hint_shuffle_join(
                classes.select("member", "group").toDF(side, f"{side}_kind")
            ),
            [side],
            "left",
        )
    # Treat a member with no wide groups as its own class, so unmatched rows do not skew the join on a null key.
    direct = direct.withColumns(
        {f"{side}_kind": F.coalesce(f"{side}_kind", side) for side in _PAIR_KEY}
    )
    join_keys = [f"{side}_kind" for side in _PAIR_KEY]
    direct = direct.join(
        hint_shuffle_join(class_pairs.toDF(*join_keys, "wide")), join_keys, "left"
    ).fillna({"wide": 0})
    return Pairing(
        direct.selectExpr(*_PAIR_KEY, "shared + wide AS shared", "wide"),
        classes,
        class_pairs,
    )


def find_overlaps(
    memberships: DataFrame, at_least: int, wide_threshold: int = WIDE_GROUP_THRESHOLD
) -> DataFrame:
    """Return the pairs with ``at_least`` or more ``shared`` groups, with ``member`` < ``partner``.

    A pair of equivalence classes is expanded only if all its member pairs belong in the result.
    """
    pairing = build_pairing(memberships, wide_threshold)
    pairs = pairing.direct.where(F.col("shared") >= at_least)
    if pairing.kinds is not None:
        class_pairs = pairing.kind_pairs.where(F.col("shared") >= at_least).toDF(
            "group", "other", "shared"
        )
        sizes = pairing.kinds.where("member = group").drop("member")
        half_expanded = striped_join(
            pairing.kinds,
            class_pairs.join(hint_shuffle_join(sizes), "group"),
            "group",
            "size",
        )
        half_expanded = half_expanded.selectExpr(
            "member AS partner", "other AS group", "shared"
        ).join(hint_shuffle_join(sizes), "group")
        expanded = striped_join(pairing.kinds, half_expanded, "group", "size").select(
            *_PAIR_KEY, "shared"
        )
        pairs = (
            pairs.drop("wide")
            .union(expanded)
            .groupBy(*_PAIR_KEY)
            .agg(F.max("shared").alias("shared"))
        )
    return pairs.where("member < partner").select(*_PAIR_KEY, "shared")


def get_connecting_edges(pairing: Pairing, at_least: int) -> DataFrame:
    """Return a sparse edge list with the same connected components as all pairs sharing ``at_least`` groups."""
    edges = (
        pairing.direct.where(F.col("shared") >= at_least)
        .where("member < partner")
        .select(*_PAIR_KEY)
    )
    if pairing.kinds is None:
        return edges
    class_edges = pairing.kind_pairs.where(F.col("shared") >= at_least).select(
        *_PAIR_KEY
    )
    self_loops = class_edges.where("member = partner").select(
        F.col("member").alias("group")
    )
    star_edges = pairing.kinds.join(
        hint_shuffle_join(self_loops), "group", "left_semi"
    ).select("member", "group")
    return edges.union(class_edges.where("member < partner")).union(star_edges)


def count_partners(pairing: Pairing) -> DataFrame:
    """Count each member's distinct ``partners``, using class sizes for those that share a wide group."""
    counts = pairing.direct.where("wide = 0").select(
        "member", F.lit(1).alias("partners")
    )
    if pairing.kinds is not None:
        sizes = pairing.kinds.where("member = group").select(
            F.col("member").alias("partner"), "size"
        )
        by_class = pairing.kind_pairs.join(hint_shuffle_join(sizes), "partner").groupBy(
            F.col("member").alias("group")
        )
        class_counts = by_class.agg((F.sum("size") - 1).alias("partners"))
        counts = counts.union(
            join_on_key(
                pairing.kinds, hint_shuffle_join(class_counts), ["group"]
            ).select("member", "partners")
        )
    return counts.groupBy("member").agg(F.sum("partners").alias("partners"))
