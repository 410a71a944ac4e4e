"""Joins between catalog tables.

``suffixed_join`` is a single-key equi-join: a key with the same name on
both sides appears once, differently named keys both stay, and any other
shared column name gets a suffix on both sides. Null keys never match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.operators.carbon import reference_keys

# Largest row count of a side broadcast to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def _renamed(df: DataFrame, shared: set[str], suffix: str, keep: set[str]) -> DataFrame:
    return df.select([F.col(c).alias(c + suffix) if c in shared and c not in keep else F.col(c)
                      for c in df.columns])


def fits_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """Whether a side is small enough to broadcast: counts at most limit + 1
    rows, so the check stops early on a large side."""
    return df.limit(limit + 1).count() <= limit


def suffixed_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str = "inner",
                  suffixes=("_x", "_y"), broadcast_right: bool = False) -> DataFrame:
    if left_key not in left.columns or right_key not in right.columns:
        raise ValueError(f"join key missing: {left_key!r} or {right_key!r}")
    same_key = left_key == right_key
    shared = set(left.columns) & set(right.columns)
    l = _renamed(left, shared, suffixes[0], {left_key} if same_key else set())
    r = _renamed(right, shared, suffixes[1], set())
    rk = right_key + suffixes[1] if right_key in shared else right_key
    if same_key:
        r = r.withColumnRenamed(rk, "__rkey")
        rk = "__rkey"
    r_side = F.broadcast(r) if broadcast_right else r
    joined = l.join(r_side, l[left_key] == r_side[rk], how)
    right_cols = [c for c in r.columns if not (same_key and c == "__rkey")]
    return joined.select(*[l[c] for c in l.columns], *[r_side[c] for c in right_cols])


def left_join_skew_safe(left: DataFrame, right: DataFrame, key: str, suffixes) -> DataFrame:
    """``left`` LEFT JOIN ``right`` on ``key`` written as an inner join plus
    the left rows whose key has no match. Adaptive execution can split a hot
    key's partition on either side of an inner join, but only the preserved
    side of an outer join; the anti join needs only the right side's distinct
    keys, which aggregate before the shuffle."""
    inner = suffixed_join(left, right, key, key, "inner", suffixes)
    right_keys = right.select(key).where(F.col(key).isNotNull()).distinct()
    unmatched = left.join(right_keys, key, "left_anti")
    rtypes = dict(right.dtypes)
    filler = [F.lit(None).cast(rtypes[c]).alias(c) for c in right.columns if c != key]
    # Same column order as the inner join's output: left columns, then right.
    shaped = unmatched.select(*left.columns, *filler).toDF(*inner.columns)
    return inner.unionByName(shaped)


def resolve_asset_ids(lookups: DataFrame, vehicles: DataFrame, batteries: DataFrame) -> DataFrame:
    """Every (lookup, matched id) pair; a lookup that matches nothing (or has
    no reference) gives one row with a null id and matched false. Candidate
    ids are exploded so the match is an equi-join on the id."""
    prefixes = {"vehicle": "VH-", "battery": "BAT-"}
    # Only the id columns are read; a semi join needs no deduplication of the
    # (large) asset tables, only of the (small) matched pairs.
    ids = (vehicles.select(F.lit("vehicle").alias("asset_kind"), F.col("Vehicle_ID").alias("matched_id"))
           .unionByName(batteries.select(F.lit("battery").alias("asset_kind"),
                                         F.col("Battery_ID").alias("matched_id")))
           .where(F.col("matched_id").isNotNull()))
    keys = F.when(F.col("asset_kind") == "vehicle", reference_keys(F.col("asset_ref"), prefixes["vehicle"])) \
        .when(F.col("asset_kind") == "battery", reference_keys(F.col("asset_ref"), prefixes["battery"]))
    cands = lookups.select("lookup_id", "asset_kind", F.explode(keys).alias("matched_id"))
    hits = cands.join(ids, ["asset_kind", "matched_id"], "left_semi").select("lookup_id", "matched_id").distinct()
    out = lookups.join(hits, "lookup_id", "left")
    return out.select("lookup_id", "asset_kind", "asset_ref", "matched_id",
                      F.col("matched_id").isNotNull().alias("matched"))
