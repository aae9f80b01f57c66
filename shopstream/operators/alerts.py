"""Coupon-abuse detection over sliding event-time windows.

A device alerts in a window of 300 s (sliding by 5 s, windows start at
multiples of 5 s since the epoch and cover [start, start + 300 s)) when
coupons were claimed there with at least three accounts (a missing account
counts as one) and no item was clicked.  At most one alert per device and
minute is kept: the alerting window with the latest end.

Time is cut into 5-second panes; a window is 60 consecutive panes.  Window
account counts come from a sweep: each account's coupon panes of a device
become merged intervals of the window starts they fall in, clicks likewise,
and +1/-1 markers summed in start order (per device and day) give runs of
starts with the same account count and click state.  Nothing is copied
into each of its 60 windows across a shuffle.  Window content (accounts,
items, events) is gathered afterwards, per run, only for the windows that
are reported: every alerting window, or one per device and minute.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.session import tasks_for

COUPON = "coupon"
CLICK = "clickItem"
PANES_PER_BUCKET = 17_280  # 5-second panes in a UTC day: the sweep's unit of work


def _is(evid: str) -> Column:
    return F.coalesce(F.col("evid") == F.lit(evid), F.lit(False))


def with_panes(actions: DataFrame, slide_s: int = 5) -> DataFrame:
    """Actions with a device, tagged with their pane (replays may remain)."""
    return (actions.where(F.col("mid").isNotNull())
            .withColumn("pane", F.floor(F.col("ts") / (slide_s * 1000))))


def claims_of(rows: DataFrame, tasks: int) -> DataFrame:
    """Distinct (mid, pane, uid) of coupon actions; a missing uid is a value of its own."""
    return rows.where(_is(COUPON)).select("mid", "pane", "uid").repartition(tasks, "mid", "uid").distinct()


def clicks_of(rows: DataFrame, tasks: int) -> DataFrame:
    """Distinct (mid, pane) holding an item click."""
    return rows.where(_is(CLICK)).select("mid", "pane").repartition(tasks, "mid").distinct()


def _covered_starts(rows: DataFrame, keys: list[str], per_window: int) -> DataFrame:
    """Merge the window starts covered by each group's panes into intervals [a, b].

    A pane p lies in the windows starting at p - (per_window - 1) .. p, so
    panes of one (mid, *keys) group closer than ``per_window + 1`` panes
    give overlapping or touching ranges and merge into one interval.
    """
    w = Window.partitionBy("mid", *keys).orderBy("pane")
    gap = F.col("pane") - F.lag("pane").over(w)
    island = F.sum(F.when(gap.isNull() | (gap > per_window), 1).otherwise(0)).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.withColumn("island", island)
            .groupBy("mid", *keys, "island")
            .agg((F.min("pane") - (per_window - 1)).alias("a"), F.max("pane").alias("b"))
            .select("mid", "a", "b"))


def _markers(intervals: DataFrame, counter: str) -> DataFrame:
    """+1 at each interval start and -1 after its end, cut at day-bucket edges."""
    pieces = intervals.withColumn(
        "bucket", F.explode(F.sequence(F.floor(F.col("a") / PANES_PER_BUCKET),
                                       F.floor(F.col("b") / PANES_PER_BUCKET))))
    lo = F.greatest("a", F.col("bucket") * PANES_PER_BUCKET)
    hi = F.least("b", (F.col("bucket") + 1) * PANES_PER_BUCKET - 1)
    counters = ("acc", "clk", "chg")

    def marker(pos: Column, step: int) -> DataFrame:
        return pieces.select("mid", "bucket", pos.alias("pos"),
                             *[F.lit(step if c == counter else 0).alias(c) for c in counters])

    return marker(lo, 1).unionByName(marker(hi + 1, -1))


def candidate_runs(claims: DataFrame, clicks: DataFrame, tasks: int, window_s: int = 300,
                   slide_s: int = 5, min_accounts: int = 3,
                   changed: DataFrame | None = None) -> DataFrame:
    """Runs of window starts with enough accounts: (mid, first, last, accounts, clicked).

    ``claims`` are distinct (mid, pane, uid) coupon claims, ``clicks``
    distinct (mid, pane) clicks.  With ``changed`` (mid, pane), only starts
    whose window holds a changed pane are returned.  The sweep is dealt to
    ``tasks`` tasks.
    """
    per_window = window_s // slide_s
    markers = (_markers(_covered_starts(claims, ["uid"], per_window), "acc")
               .unionByName(_markers(_covered_starts(clicks, [], per_window), "clk")))
    if changed is not None:
        markers = markers.unionByName(_markers(_covered_starts(changed, [], per_window), "chg"))
    points = (markers.repartition(tasks, "mid", "bucket")
              .groupBy("mid", "bucket", "pos")
              .agg(F.sum("acc").alias("acc"), F.sum("clk").alias("clk"), F.sum("chg").alias("chg")))
    w = Window.partitionBy("mid", "bucket").orderBy("pos")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = points.select(
        "mid", "pos", F.lead("pos").over(w).alias("next_pos"),
        F.sum("acc").over(running).alias("accounts"),
        F.sum("clk").over(running).alias("clicks"),
        F.sum("chg").over(running).alias("changes"))
    keep = F.col("next_pos").isNotNull() & (F.col("accounts") >= min_accounts)
    if changed is not None:
        keep = keep & (F.col("changes") > 0)
    return runs.where(keep).select(
        "mid", F.col("pos").alias("first"), (F.col("next_pos") - 1).alias("last"),
        F.col("accounts").cast("bigint").alias("accounts"),
        (F.col("clicks") > 0).alias("clicked"))


def runs_to_windows(runs: DataFrame) -> DataFrame:
    """One row per window start of each run: (mid, start, accounts, clicked)."""
    return runs.select("mid", F.explode(F.sequence("first", "last")).alias("start"),
                       "accounts", "clicked")


def _sorted_distinct(arr: Column) -> Column:
    return F.sort_array(F.array_distinct(arr))


def windows_with_content(runs: DataFrame, rows: DataFrame, tasks: int, window_s: int = 300,
                         slide_s: int = 5) -> DataFrame:
    """Expand runs (mid, first, last, accounts) into windows with their content.

    ``rows`` are pane-tagged actions (mid, pane, ts, evid, msg_id, uid,
    itemid).  Runs are cut into pieces of at most 60 starts; each piece
    meets the actions it spans once, through an equi-join on (mid, bucket
    of 60 panes) filtered to the span; the piece's actions are gathered into
    one array and every start takes its slice in the task.  Replayed
    messages fold into one event.
    """
    per_window = window_s // slide_s
    # cut long runs into pieces of at most one window length, so one gathered
    # array never holds more than two windows' worth of a device's actions;
    # a piece is identified by (mid, first): pieces of one device never overlap
    pieces = (runs.withColumn("piece", F.explode(F.sequence("first", "last", F.lit(per_window))))
              .select("mid", F.col("piece").alias("first"),
                      F.least(F.col("last"), F.col("piece") + (per_window - 1)).alias("last"),
                      "accounts"))
    spans = pieces.withColumn(
        "bucket", F.explode(F.sequence(F.floor(F.col("first") / per_window),
                                       F.floor((F.col("last") + per_window - 1) / per_window))))
    cells = rows.select("mid", "pane", F.floor(F.col("pane") / per_window).alias("bucket"),
                        F.struct("pane", "ts", "evid", "msg_id", "uid", "itemid",
                                 _is(COUPON).alias("coupon")).alias("cell")).repartition(tasks, "mid", "bucket")
    gathered = (spans.join(cells, ["mid", "bucket"])
                .where(F.col("pane").between(F.col("first"), F.col("last") + (per_window - 1)))
                .groupBy("mid", "first", "last", "accounts")
                .agg(F.collect_list("cell").alias("cells")))
    starts = gathered.select("mid", "accounts", "cells",
                             F.explode(F.sequence("first", "last")).alias("start"))
    inside = F.filter("cells", lambda c: c["pane"].between(F.col("start"),
                                                           F.col("start") + (per_window - 1)))
    coupons = F.filter("w", lambda c: c["coupon"])
    start_ms = F.col("start") * (slide_s * 1000)
    return (starts.select("mid", "start", "accounts", inside.alias("w"))
            .select("mid",
                    F.timestamp_millis(start_ms).alias("window_start"),
                    F.timestamp_millis(start_ms + window_s * 1000).alias("window_end"),
                    "accounts",
                    _sorted_distinct(F.transform(coupons, lambda c: c["uid"])).alias("uids"),
                    _sorted_distinct(F.transform(coupons, lambda c: c["itemid"])).alias("item_ids"),
                    F.transform(_sorted_distinct(F.transform(
                        "w", lambda c: F.struct(c["ts"], c["evid"], c["msg_id"]))),
                        lambda e: e["evid"]).alias("events")))


def alert_windows(actions: DataFrame, window_s: int = 300, slide_s: int = 5,
                  min_accounts: int = 3) -> DataFrame:
    """Every alerting (device, window) before throttling.

    ``actions`` needs mid, uid, evid, itemid, ts and msg_id; replays may be
    present.  Columns: mid, window_start, window_end, accounts, uids,
    item_ids, events.
    """
    rows = with_panes(actions, slide_s)
    tasks = tasks_for(actions.sparkSession, actions.count())
    runs = candidate_runs(claims_of(rows, tasks), clicks_of(rows, tasks), tasks, window_s, slide_s, min_accounts)
    return windows_with_content(runs.where(~F.col("clicked")), rows, tasks, window_s, slide_s)


def latest_per_minute(windows: DataFrame, window_s: int = 300, slide_s: int = 5) -> DataFrame:
    """The latest-starting window per device and minute of window end, as one-start runs."""
    end_ms = (F.col("start") * slide_s + window_s) * 1000
    kept = (windows.groupBy("mid", F.floor(end_ms / 60_000).alias("minute"))
            .agg(F.max("start").alias("start")))
    return kept.select("mid", F.col("start").alias("first"), F.col("start").alias("last"),
                       F.lit(None).cast("bigint").alias("accounts"))


def throttle_alerts(windows: DataFrame) -> DataFrame:
    """One alert per device and minute of window end: the latest-ending window.

    alert_id is ``<mid>_<floor(end ms / 60000)>``; ts is the window end in ms.
    """
    end_ms = F.unix_millis("window_end")
    keyed = windows.withColumn("ts", end_ms).withColumn(
        "alert_id", F.concat_ws("_", F.col("mid"), F.floor(end_ms / 60_000).cast("string")))
    best = (keyed.groupBy("alert_id")
            .agg(F.max_by(F.struct("mid", "uids", "item_ids", "events", "ts"), F.col("ts"))
                 .alias("a")))
    return best.select("alert_id", "a.mid", "a.uids", "a.item_ids", "a.events", "a.ts")


def coupon_alerts(actions: DataFrame, window_s: int = 300, slide_s: int = 5,
                  min_accounts: int = 3) -> DataFrame:
    """The throttled alerts straight from actions: content only for the kept windows."""
    rows = with_panes(actions, slide_s)
    tasks = tasks_for(actions.sparkSession, actions.count())
    runs = candidate_runs(claims_of(rows, tasks), clicks_of(rows, tasks), tasks, window_s, slide_s, min_accounts)
    kept = latest_per_minute(runs_to_windows(runs.where(~F.col("clicked"))), window_s, slide_s)
    return throttle_alerts(windows_with_content(kept, rows, tasks, window_s, slide_s))


def withdrawn_alerts(actions: DataFrame, window_s: int = 300, slide_s: int = 5,
                     min_accounts: int = 3) -> DataFrame:
    """Alerts that stood for a while and then fell to an item click that arrived late.

    Time runs on two axes: a window covers event times, and what is known of it
    grows with arrival times.  From its end on, a window stands once claims of
    enough accounts have arrived, until its first click arrives.  So two moments
    describe it: ``born``, the later of its end and the arrival of the last account
    needed, and ``died``, its first click's arrival.  An alert is stored while any
    window of its device and minute stands.  Only minutes with a click that came
    after some window's end are looked at.

    ``actions`` needs mid, uid, evid, ts and arrival_ts; replays may be present.
    Columns: alert_id, mid, stored_at, withdrawn_at.
    """
    per_window = window_s // slide_s
    rows = with_panes(actions, slide_s)
    clicks = rows.where(_is(CLICK)).groupBy("mid", "pane").agg(F.min("arrival_ts").alias("at"))
    claims = rows.where(_is(COUPON)).groupBy("mid", "pane", "uid").agg(F.min("arrival_ts").alias("at"))

    # windows (by start) that hold a click and had ended before it arrived
    last = F.least("pane", F.ceil(F.unix_micros("at") / (slide_s * 1_000_000)) - per_window - 1)
    late = (clicks.withColumn("last", last).where(F.col("last") > F.col("pane") - per_window)
            .select("mid", F.explode(F.sequence(F.col("pane") - (per_window - 1), "last")).alias("start")))
    minutes = late.select("mid", F.floor((F.col("start") + per_window) * slide_s / 60).alias("minute")).distinct()
    windows = minutes.withColumn("start", F.explode(F.sequence(
        F.ceil(F.col("minute") * 60 / slide_s) - per_window,
        F.ceil((F.col("minute") + 1) * 60 / slide_s) - 1 - per_window)))

    # each window meets the panes it spans through the one or two buckets they lie in
    spans = windows.withColumn("bucket", F.explode(F.sequence(
        F.floor(F.col("start") / per_window), F.floor((F.col("start") + per_window - 1) / per_window))))
    inside = F.col("pane").between(F.col("start"), F.col("start") + per_window - 1)

    def within(cells: DataFrame) -> DataFrame:
        return spans.join(cells.withColumn("bucket", F.floor(F.col("pane") / per_window)),
                          ["mid", "bucket"]).where(inside)

    arrived = within(claims).groupBy("mid", "minute", "start", "uid").agg(F.min("at").alias("at"))
    nth = F.row_number().over(Window.partitionBy("mid", "start").orderBy("at", "uid"))
    enough = arrived.withColumn("nth", nth).where(F.col("nth") == min_accounts)
    vetoed = within(clicks).groupBy("mid", "start").agg(F.min("at").alias("died"))
    end = F.timestamp_micros((F.col("start") + per_window) * slide_s * 1_000_000)
    stood = (enough.join(vetoed, ["mid", "start"], "left").withColumn("born", F.greatest("at", end))
             .where(F.col("died").isNull() | (F.col("born") < F.col("died"))))
    return (stood.groupBy("mid", "minute")
            .agg(F.min("born").alias("stored_at"), F.max("died").alias("withdrawn_at"),
                 F.count_if(F.col("died").isNull()).alias("standing"))
            .where("standing = 0")
            .select(F.concat_ws("_", "mid", F.col("minute").cast("string")).alias("alert_id"), "mid",
                    "stored_at", "withdrawn_at"))
