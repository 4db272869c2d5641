"""Reports over the source's log of definition requests.

All reports are exact at any size: requests are dealt out or counted by steps of
time first, and only what is left of each step is put in order. No task sorts all
requests of a pass, a kind or an object, however large its share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ddlharvest import schemas as S
from ddlharvest.functions.joins import sized
from ddlharvest.functions.names import fold, kind_code, kind_label, trim_spaces
from ddlharvest.functions.ranking import with_sum_before

MINUTE = 60_000_000
DAY = 24 * 60 * MINUTE
QUANTILES = {"p50_us": 50, "p95_us": 95, "p99_us": 99}


def _start_of(micros: Column, step: int) -> Column:
    return micros - F.pmod(micros, F.lit(step))


def request_latency_report(requests: DataFrame) -> DataFrame:
    """Per pass and kind: requests, unanswered ones, and exact latency ranks in microseconds.

    A percentile is the latency at rank ceil(q * n). Latencies are counted in
    steps that keep their leading 11 bits; the step that holds a rank is then
    counted value by value. Requests that end before they start have no latency.
    """
    took = F.unix_micros("end_time") - F.unix_micros("request_time")
    rows = requests.select("pass_number", "table_kind", F.col("end_time").isNull().alias("open"), F.when(took >= 0, took).alias("us"))
    totals = rows.groupBy("pass_number", "table_kind").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if("open").alias("unanswered"),
        F.count("us").alias("n"),
        F.max("us").alias("max_us"),
        F.sum("us").alias("total_us"),
    )
    timed = rows.where("us is not null").withColumn("low_bits", F.greatest(F.length(F.bin("us")) - 11, F.lit(0)))
    timed = timed.withColumn("step", F.expr("shiftleft(shiftright(us, low_bits), low_bits)"))
    group = ["pass_number", "table_kind"]
    steps = timed.groupBy(*group, "step").agg(F.count(F.lit(1)).alias("held"))
    ordered = Window.partitionBy(*group).orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = steps.withColumn("upto", F.sum("held").over(ordered)).withColumn("n", F.sum("held").over(Window.partitionBy(*group)))
    ranks = F.array(*[F.struct(F.lit(name).alias("name"), F.expr(f"(n * {q} + 99) div 100").alias("rank")) for name, q in QUANTILES.items()])
    wanted = steps.select(*group, "step", (F.col("upto") - F.col("held")).alias("before"), "upto", F.explode(ranks).alias("r"))
    wanted = sized(wanted.where("r.rank > before and r.rank <= upto").select(*group, "step", "before", "r.name", "r.rank"))

    def same(a: DataFrame, b: DataFrame, *names: str) -> Column:
        hit = F.lit(True)
        for name in names:
            hit = hit & a[name].eqNullSafe(b[name])
        return hit

    held = wanted.select(*group, "step").distinct()
    values = timed.join(held, same(timed, held, *group, "step"), "left_semi").groupBy(*group, "step", "us").agg(F.count(F.lit(1)).alias("held"))
    ordered = Window.partitionBy(*group, "step").orderBy("us").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    values = values.withColumn("upto", F.sum("held").over(ordered))
    reached = values.join(wanted, same(values, wanted, *group, "step") & (wanted["before"] + values["upto"] >= wanted["rank"]))
    found = reached.groupBy(*[values[c] for c in group]).agg(*[F.min(F.when(F.col("name") == name, F.col("us"))).alias(name) for name in QUANTILES])
    return totals.join(found, same(totals, found, *group), "left").select(
        *[totals[c] for c in group], "requests", "unanswered", *QUANTILES, "max_us", "total_us"
    )


def source_load(requests: DataFrame) -> DataFrame:
    """Per UTC minute with a start or an end: requests started, ended, at most running at once, and carried over.

    A request runs from its start up to, not including, its end; one without an
    end after its start is counted as started but never runs. Requests without a
    start time are left out.
    """
    begin, end = F.unix_micros("request_time"), F.unix_micros("end_time")
    rows = requests.where("request_time is not null").select(begin.alias("begin"), end.alias("end"), F.coalesce(end > begin, F.lit(False)).alias("runs"))
    zero, one = F.lit(0), F.lit(1)
    starts = F.struct(F.col("begin").alias("at"), one.alias("started"), zero.alias("ended"), F.col("runs").cast("int").alias("change"))
    ends = F.struct(F.col("end").alias("at"), zero.alias("started"), one.alias("ended"), F.lit(-1).alias("change"))
    events = rows.select(F.explode(F.when(F.col("runs"), F.array(starts, ends)).otherwise(F.array(starts))).alias("e")).select("e.*")
    instants = events.groupBy("at").agg(F.sum("started").alias("started"), F.sum("ended").alias("ended"), F.sum("change").alias("change"))
    instants = instants.withColumn("minute", _start_of(F.col("at"), MINUTE))
    so_far = Window.partitionBy("minute").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    minutes = (
        instants.withColumn("running", F.sum("change").over(so_far))
        .groupBy("minute")
        .agg(
            F.sum("started").alias("started"),
            F.sum("ended").alias("ended"),
            F.sum("change").alias("change"),
            F.max("running").alias("highest"),
            F.min("at").alias("first"),
        )
        .withColumn("day", _start_of(F.col("minute"), DAY))
    )
    minutes = sized(minutes)
    # What runs at midnight follows from one number a day; the rest from the minutes of the day.
    days = minutes.groupBy("day").agg(F.sum("change").alias("change"))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("day", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("at_midnight"))
    before = Window.partitionBy("day").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    within = minutes.join(days, "day").withColumn("base", F.col("at_midnight") + F.coalesce(F.sum("change").over(before), F.lit(0)))
    # Requests begun earlier all run at the minute's start, unless something happens at that very instant.
    peak = F.greatest(F.when(F.col("first") > F.col("minute"), F.col("base")), F.col("base") + F.col("highest"))
    return within.select(F.timestamp_micros("minute").alias("minute"), "started", "ended", peak.alias("peak"), (F.col("base") + F.col("change")).alias("carried"))


def source_outages(requests: DataFrame, gap_us: int = 10_000_000) -> DataFrame:
    """Spells in which the source dropped requests, each at most `gap_us` after the one before.

    dropped and answered count the requests of a spell by how they ended, unanswered
    the objects and passes of dropped ones that no later request answered.
    """
    at = F.unix_micros("request_time")
    asked = F.struct("database_name", "object_name", "table_kind", "pass_number").alias("asked")
    rows = requests.where("request_time is not null").select(at.alias("at"), asked, F.col("end_time").isNull().alias("lost"))
    lost = rows.where("lost")
    times = lost.groupBy("at").agg(F.count(F.lit(1)).alias("n")).withColumn("day", _start_of(F.col("at"), DAY))
    in_day, so_far = Window.partitionBy("day").orderBy("at"), (Window.unboundedPreceding, Window.currentRow)
    times = times.withColumn("opens", (F.coalesce(F.col("at") - F.lag("at").over(in_day) > gap_us, F.lit(True))).cast("int"))
    spells = times.withColumn("spell", F.sum("opens").over(in_day.rowsBetween(*so_far))).groupBy("day", "spell")
    spells = sized(spells.agg(F.min("at").alias("first"), F.max("at").alias("last"), F.sum("n").alias("dropped")))
    # Spells of one day lie more than a gap apart, so their number is bounded by the time the log spans.
    overall = Window.orderBy("first")
    opens = F.coalesce(F.col("first") - F.lag("last").over(overall) > gap_us, F.lit(True)).cast("int")
    joined = spells.withColumn("opens", opens).withColumn("outage", F.sum("opens").over(overall.rowsBetween(*so_far)))
    outages = sized(joined.groupBy("outage").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("dropped").alias("dropped")))

    minutes = F.sequence(_start_of(F.col("first"), MINUTE), F.col("last"), F.lit(MINUTE))
    covered = outages.select("outage", "first", "last", F.explode(minutes).alias("minute"))
    inside = rows.withColumn("minute", _start_of(F.col("at"), MINUTE)).join(covered, "minute").where("at between first and last")
    answered = inside.where("not lost").groupBy("outage").agg(F.count(F.lit(1)).alias("answered"))
    last_lost = inside.where("lost").groupBy("outage", "asked").agg(F.max("at").alias("last_lost"))
    last_answer = rows.where("not lost").groupBy("asked").agg(F.max("at").alias("last_answer"))
    open_ = last_lost.join(last_answer, "asked", "left").where("last_answer is null or last_answer <= last_lost")
    unanswered = open_.groupBy("outage").agg(F.count(F.lit(1)).alias("unanswered"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return outages.join(answered, "outage", "left").join(unanswered, "outage", "left").select(
        F.timestamp_micros("first").alias("first_time"), F.timestamp_micros("last").alias("last_time"), "dropped", zero("answered"), zero("unanswered")
    )


def history_writes(history: DataFrame) -> DataFrame:
    """`attempt` (object and pass), `at` and `ok` of each write of the extraction, its mistyped process included."""
    attempt = F.struct("db", "object", "object_type", "pass_number").alias("attempt")
    rows = history.where(fold("process") == S.EXTRACTION)
    ok = F.coalesce(F.bool_or(F.col("result") == S.SUCCESS), F.lit(False))
    return rows.groupBy(attempt, F.unix_micros("timestamp").alias("at")).agg(ok.alias("ok"))


def request_writes(requests: DataFrame, writes: DataFrame) -> DataFrame:
    """Each request with its `attempt` and the latest of `writes` not after it, as `written` (at, ok).

    Requests and writes of an attempt are dealt out by day. The last write of each
    day is carried to the days after it, so an attempt with very many requests is
    spread over tasks.
    """
    attempt = F.struct(
        trim_spaces("database_name").alias("db"), trim_spaces("object_name").alias("object"), kind_label("table_kind").alias("object_type"), "pass_number"
    )
    none = F.lit(None)
    events = writes.select("attempt", "at", F.struct("at", "ok").alias("write"), none.cast("bigint").alias("request_id"), F.lit(False).alias("sent")).unionByName(
        requests.select(attempt.alias("attempt"), F.unix_micros("request_time").alias("at"), none.cast("struct<at:bigint,ok:boolean>").alias("write"), "request_id", F.lit(True).alias("sent"))
    ).withColumn("day", _start_of(F.coalesce("at", F.lit(0)), DAY))
    earlier = Window.partitionBy("attempt").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("attempt", "day").agg(F.max("write").alias("latest"))
    days = days.select("attempt", "day", F.last("latest", ignorenulls=True).over(earlier).alias("carried"))
    # A write counts for requests of the same instant.
    so_far = Window.partitionBy("attempt", "day").orderBy("at", "sent").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    written = F.when(F.col("at").isNotNull(), F.coalesce(F.last("write", ignorenulls=True).over(so_far), F.col("carried")))
    return events.join(days, ["attempt", "day"]).withColumn("written", written).where("sent").select("request_id", "attempt", "at", "written")


def request_of_attempt(matched: DataFrame) -> DataFrame:
    """One row per request of `request_writes`: its write, the result, and whether it was the last for that write."""
    last = matched.where("written is not null").groupBy("attempt", "written").agg(F.max(F.struct("at", "request_id")).alias("final"))
    rows = matched.join(last, ["attempt", "written"], "left")
    return rows.select(
        "request_id", F.timestamp_micros("written.at").alias("write_time"),
        F.when(F.col("written.ok"), S.SUCCESS).when(~F.col("written.ok"), S.FAILURE).alias("result"), (F.col("final.request_id") == F.col("request_id")).alias("last"),
    )


def unrequested_writes(matched: DataFrame, writes: DataFrame) -> DataFrame:
    """The writes to which no request of `request_writes` belongs."""
    used = matched.select("attempt", F.col("written.at").alias("at")).distinct()
    return writes.join(used, ["attempt", "at"], "left_anti").select("attempt.*", F.timestamp_micros("at").alias("timestamp"))


def fetch_batches(inventory: DataFrame, requests: DataFrame, n: int = 24) -> DataFrame:
    """`inventory` in `n` batches whose expected durations differ by at most one object's.

    An object is expected to take as long as requests for its kind took in its
    database, or else in any, or else a second. Objects are taken in the order of
    their names and cut where the running sum passes the next n-th of the whole, so
    the same tables always give the same batches.
    """
    took = F.unix_micros("end_time") - F.unix_micros("request_time")
    timed = requests.select(fold("database_name").alias("_db"), F.col("table_kind").alias("_kind"), took.alias("us")).where("us >= 0")
    sums = timed.groupBy("_db", "_kind").agg(F.sum("us").alias("us"), F.count(F.lit(1)).alias("n"))
    by_kind = sums.groupBy("_kind").agg(F.expr("sum(us) div sum(n)").alias("of_kind"))
    keyed = inventory.select(*S.IDENTITY, fold("db").alias("_db"), kind_code("object_type").alias("_kind"))
    expected = keyed.join(sums.select("_db", "_kind", F.expr("us div n").alias("own")), ["_db", "_kind"], "left").join(by_kind, "_kind", "left")
    expected = expected.select(*S.IDENTITY, F.coalesce("own", "of_kind", F.lit(1_000_000)).cast("bigint").alias("expected_us"))
    summed = with_sum_before(expected, S.IDENTITY, "expected_us", "before")
    total = F.lit(summed.agg(F.sum("expected_us")).first()[0] or 1)
    # All objects may be expected to take no time at all; then one batch has them.
    batch = F.least((F.col("before").cast("decimal(38,0)") * n / F.greatest(total, F.lit(1))).cast("int") + 1, F.lit(n))
    return summed.select(*S.IDENTITY, "expected_us", batch.alias("batch"))
