"""Current alert per vehicle: latest window, upsert (merge) and change feed.

The window feed arrives in batches, one per distinct ``ingestion_time``
(its clock).  Within a batch each vehicle's winner is its row with the
greatest ``window_end``, then the smallest ``route_id``, nulls last.  The
winner updates the stored row when its ``window_end`` is not older than the
stored one (the recency guard), and is inserted when the vehicle is new.

Folding the batches one by one has a closed form: the stored window_end
only grows, so the last applied update is the winner of the latest batch
among those whose winner has the greatest window_end of all.  That is the
vehicle's row first in the order (window_end desc, ingestion_time desc,
route_id asc nulls last), one ``min_by`` per vehicle: map-side combined,
so no task ever holds all rows of a busy vehicle.  Applying a micro-batch
that holds many feed batches, or the same batch twice, gives the same
table as applying them one at a time.

Only ``keep_raised`` needs the sequence of applied updates; it works on the
per-(vehicle, batch) winners, whose number per vehicle is bounded by the
number of batches, not by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import alert_status, uuid_from
from fleetlens.schemas import GOLD, GOLD_INSERT_ONLY, SILVER, names

_FEED_VALUE_COLS = [c for c in names(GOLD) if c not in
                    ("alert_id", "alert_status", "alert_raised_at", "last_updated_at", "resolved_at")]


def _neg_micros(c: Column) -> Column:
    return -F.unix_micros(c)


def _route_key(route: Column) -> list[Column]:
    """Smallest route_id first, nulls last."""
    return [route.isNull(), route]


def _tiebreak(df: DataFrame) -> Column:
    """A total order among rows equal on the ranking keys (e.g. two dimension rows)."""
    return F.xxhash64(*[F.col(c) for c in df.columns])


def _key(*parts: Column) -> Column:
    return F.struct(*[p.alias(f"k{i}") for i, p in enumerate(parts)])


def latest_per_vehicle(df: DataFrame, key: str = "vehicle_id") -> DataFrame:
    """Each key's row with the greatest window_end, then smallest route_id (nulls last).

    An aggregation, not a window: partial ``min_by`` runs before the shuffle.
    """
    cols = df.columns
    order = _key(_neg_micros(F.col("window_end")), *_route_key(F.col("route_id")), _tiebreak(df))
    picked = df.groupBy(key).agg(F.min_by(F.struct(*[F.col(c) for c in cols]), order).alias("_r"))
    return picked.select("_r.*")


def with_status(feed: DataFrame) -> DataFrame:
    return feed.withColumn("alert_status", alert_status(F.col("severity")))


def _stamps(clock: Column, status: Column) -> dict[str, Column]:
    return {
        "alert_raised_at": F.when(status == "OPEN", clock),
        "last_updated_at": clock,
        "resolved_at": F.when(status == "RESOLVED", clock),
    }


def alert_stamps(df: DataFrame, clock: Column) -> DataFrame:
    """Add alert_status and the stamps: raised only when OPEN, resolved only when RESOLVED."""
    d = with_status(df) if "alert_status" not in df.columns else df
    for name, value in _stamps(clock, F.col("alert_status")).items():
        d = d.withColumn(name, value)
    return d


def vehicle_changes(feed: DataFrame, guarded: bool = True) -> DataFrame:
    """Per vehicle: the final applied winner and the first batch's winner.

    ``guarded`` orders by (window_end, batch) for the recency-guarded merge;
    without the guard the last batch's winner wins.
    """
    feed = with_status(feed.select(*names(SILVER)))
    value_cols = _FEED_VALUE_COLS + ["alert_status", "ingestion_time"]
    we, it, route = F.col("window_end"), F.col("ingestion_time"), F.col("route_id")
    tb = _tiebreak(feed)
    if guarded:
        final_key = _key(_neg_micros(we), _neg_micros(it), *_route_key(route), tb)
    else:
        final_key = _key(_neg_micros(it), _neg_micros(we), *_route_key(route), tb)
    first_key = _key(F.unix_micros(it), _neg_micros(we), *_route_key(route), tb)
    return feed.groupBy("vehicle_id").agg(
        F.min_by(F.struct(*[F.col(c) for c in value_cols]), final_key).alias("final"),
        F.min_by(F.struct("driver_name", "route_name", "home_depot", "ingestion_time"),
                 first_key).alias("first"),
    )


def _merge(state: DataFrame, changes: DataFrame, guarded: bool,
           raised_override: Column | None = None) -> DataFrame:
    """Full outer merge of the stored rows with one change row per vehicle."""
    s = state.select(*[F.col(c).alias(f"s_{c}") for c in names(GOLD)])
    j = s.join(changes, s["s_vehicle_id"] == changes["vehicle_id"], "full_outer")
    fin = F.col("final")
    present = F.col("s_vehicle_id").isNotNull()
    incoming = F.col("vehicle_id").isNotNull() & fin.isNotNull()
    if guarded:
        apply = incoming & (~present | (fin["window_end"] >= F.col("s_window_end")))
    else:
        apply = incoming
    clock = fin["ingestion_time"]
    status = fin["alert_status"]
    stamps = _stamps(clock, status)
    if raised_override is not None:
        stamps["alert_raised_at"] = raised_override
    out = []
    for c in names(GOLD):
        stored = F.col(f"s_{c}")
        if c == "alert_id":
            new = uuid_from(F.col("vehicle_id"), F.unix_micros(F.col("first.ingestion_time")))
        elif c == "vehicle_id":
            new = F.col("vehicle_id")
        elif c in GOLD_INSERT_ONLY:
            new = F.col(f"first.{c}")
        elif c in stamps:
            new = stamps[c]
        else:
            new = fin[c]
        if c in GOLD_INSERT_ONLY:
            # Insert-only columns keep the stored value on update.
            value = F.when(present, stored).otherwise(new)
        else:
            value = F.when(apply, new).otherwise(stored)
        out.append(value.cast(GOLD[c].dataType).alias(c))
    return j.select(*out)


def upsert_alerts(state: DataFrame, feed: DataFrame, guarded: bool = True,
                  keep_raised: bool = False) -> DataFrame:
    """The alert table after folding ``feed``'s batches into ``state``.

    ``guarded=False`` is the original merge without the recency test.
    ``keep_raised`` keeps ``alert_raised_at`` while an alert stays open.
    """
    if keep_raised:
        return _upsert_keep_raised(state, feed)
    return _merge(state, vehicle_changes(feed, guarded), guarded)


def batch_winners(feed: DataFrame) -> DataFrame:
    """Each vehicle's winner per batch (distinct ingestion_time), with its status."""
    feed = with_status(feed.select(*names(SILVER)))
    value_cols = _FEED_VALUE_COLS + ["alert_status", "ingestion_time"]
    key = _key(_neg_micros(F.col("window_end")), *_route_key(F.col("route_id")), _tiebreak(feed))
    w = feed.groupBy("vehicle_id", "ingestion_time").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min_by(F.struct(*[F.col(c) for c in value_cols]), key).alias("w"))
    return w


def _upsert_keep_raised(state: DataFrame, feed: DataFrame) -> DataFrame:
    winners = batch_winners(feed).select("vehicle_id", "ingestion_time", "w")
    seed = state.select(F.col("vehicle_id").alias("_sv"), F.col("window_end").alias("s_we"))
    w = winners.join(seed, winners["vehicle_id"] == seed["_sv"], "left").drop("_sv")
    by_vehicle = Window.partitionBy("vehicle_id")
    earlier = by_vehicle.orderBy("ingestion_time").rowsBetween(Window.unboundedPreceding, -1)
    we = F.col("w.window_end")
    run_max = F.greatest(F.max(we).over(earlier), F.col("s_we"))
    w = w.withColumn("applied", run_max.isNull() | (we >= run_max))
    resolved_at = F.when(F.col("applied") & (F.col("w.alert_status") == "RESOLVED"),
                         F.col("ingestion_time"))
    w = w.withColumn("last_resolved", F.max(resolved_at).over(by_vehicle))
    in_streak = F.col("applied") & (F.col("last_resolved").isNull()
                                    | (F.col("ingestion_time") > F.col("last_resolved")))
    agg = w.groupBy("vehicle_id").agg(
        F.max_by(F.when(F.col("applied"), F.col("w")), F.when(F.col("applied"), F.col("ingestion_time")))
        .alias("final"),
        F.min_by(F.struct(F.col("w.driver_name").alias("driver_name"),
                          F.col("w.route_name").alias("route_name"),
                          F.col("w.home_depot").alias("home_depot"),
                          F.col("ingestion_time")), F.col("ingestion_time")).alias("first"),
        F.min(F.when(in_streak, F.col("ingestion_time"))).alias("streak_start"),
        F.max("last_resolved").alias("last_resolved"),
    )
    # While every applied update is open, a stored open alert keeps its first stamp.
    keep_stored = (F.col("last_resolved").isNull() & F.col("s_vehicle_id").isNotNull()
                   & (F.col("s_alert_status") == "OPEN"))
    raised = F.when(F.col("final.alert_status") == "OPEN",
                    F.when(keep_stored, F.col("s_alert_raised_at")).otherwise(F.col("streak_start")))
    return _merge(state, agg, True, raised_override=raised)


def alert_history(state: DataFrame, feed: DataFrame) -> DataFrame:
    """Every version of every alert row while ``feed``'s batches are folded into ``state``.

    A stored row is version 1 of its vehicle, valid from the beginning (null
    ``valid_from``).  Each batch whose winner is recent enough to be applied
    gives the next version.  Only the winners, one per vehicle and batch,
    are ordered per vehicle.
    """
    stored = state.select(F.col("vehicle_id"), F.struct(*names(GOLD)).alias("s"))
    by_time = Window.partitionBy("vehicle_id").orderBy("ingestion_time")
    earlier = by_time.rowsBetween(Window.unboundedPreceding, -1)
    w = batch_winners(feed).drop("rows").join(stored, "vehicle_id", "left")
    newest = F.greatest(F.max("w.window_end").over(earlier), F.col("s.window_end"))
    w = (w.withColumn("_newest", newest)
          .withColumn("first", F.first(F.struct("w.driver_name", "w.route_name", "w.home_depot", "ingestion_time"))
                      .over(by_time))
          .where(F.col("_newest").isNull() | (F.col("w.window_end") >= F.col("_newest"))))
    stamps = _stamps(F.col("ingestion_time"), F.col("w.alert_status"))
    columns = []
    for c in names(GOLD):
        if c == "alert_id":
            value = uuid_from(F.col("vehicle_id"), F.unix_micros("first.ingestion_time"))
        elif c == "vehicle_id":
            value = F.col(c)
        elif c in GOLD_INSERT_ONLY:
            value = F.col(f"first.{c}")
        else:
            value = stamps[c] if c in stamps else F.col(f"w.{c}")
        if c in GOLD_INSERT_ONLY:
            value = F.when(F.col("s").isNotNull(), F.col(f"s.{c}")).otherwise(value)
        columns.append(value.cast(GOLD[c].dataType).alias(c))
    versions = state.select(*names(GOLD), F.lit(None).cast("timestamp").alias("valid_from")).unionByName(
        w.select(*columns, F.col("ingestion_time").alias("valid_from")))
    order = Window.partitionBy("vehicle_id").orderBy(F.col("valid_from").asc_nulls_first())
    return versions.select(*names(GOLD), F.row_number().over(order).cast("bigint").alias("version"), "valid_from",
                           F.lead("valid_from").over(order).alias("valid_to"))


def alert_changes(before: DataFrame, after: DataFrame, key: str = "vehicle_id") -> DataFrame:
    """Change feed between two alert snapshots: insert, update pre/post images, delete."""
    cols = names(GOLD)
    b = before.select(*[F.col(c).alias(f"b_{c}") for c in cols])
    a = after.select(*[F.col(c).alias(f"a_{c}") for c in cols])
    j = b.join(a, b[f"b_{key}"] == a[f"a_{key}"], "full_outer")
    same = None
    for c in cols:
        eq = F.col(f"b_{c}").eqNullSafe(F.col(f"a_{c}"))
        same = eq if same is None else same & eq
    in_b, in_a = F.col(f"b_{key}").isNotNull(), F.col(f"a_{key}").isNotNull()

    def image(kind: str, prefix: str) -> Column:
        return F.struct(F.lit(kind).alias("change_type"),
                        *[F.col(f"{prefix}_{c}").alias(c) for c in cols])

    rows = (F.when(in_b & in_a & ~same, F.array(image("update_preimage", "b"), image("update_postimage", "a")))
             .when(in_a & ~in_b, F.array(image("insert", "a")))
             .when(in_b & ~in_a, F.array(image("delete", "b"))))
    return j.select(F.explode(rows).alias("c")).select("c.*")


def status_counts(feed: DataFrame) -> DataFrame:
    """Per batch: rows received, vehicles kept, and open and resolved winners."""
    w = batch_winners(feed)
    return (w.groupBy(F.col("ingestion_time").alias("batch_time"))
             .agg(F.sum("rows").alias("input_rows"),
                  F.count(F.lit(1)).alias("vehicles"),
                  F.count_if(F.col("w.alert_status") == "OPEN").alias("open_count"),
                  F.count_if(F.col("w.alert_status") == "RESOLVED").alias("resolved_count")))
