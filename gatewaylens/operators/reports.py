"""Usage reports over the report input (range and source filter applied).

Every report is an aggregate whose partial step runs map-side, so only one row
per group and task crosses the shuffle; global values (totals, histogram
bounds) are scalar subqueries computed once and planned inside the same query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatewaylens.operators.measures import as_double, exact_cost, long_sum

TOP_K = 8
HISTOGRAM_BINS = 20


def total_requests(r: DataFrame) -> DataFrame:
    return r.agg(F.count(F.lit(1)).alias("requests"))


def unique_sessions(r: DataFrame) -> DataFrame:
    """Distinct session ids; the empty id counts as one session."""
    return r.agg(F.count_distinct("session_id").alias("sessions"))


def approx_unique_sessions(r: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct sessions (standard error
    ``relative_sd``); a fixed-size sketch per task instead of a key shuffle."""
    return r.agg(F.approx_count_distinct("session_id", relative_sd).cast("double").alias("sessions_estimate"))


def total_cost(r: DataFrame) -> DataFrame:
    return r.agg(as_double(exact_cost()).alias("cost_usd"))


def total_tokens(r: DataFrame) -> DataFrame:
    return r.agg(long_sum("total_tokens").alias("total_tokens"))


def cache_hit_rate(r: DataFrame) -> DataFrame:
    """Percentage of requests served from cache; null for no rows."""
    hits = F.count_if(F.col("cache_hit")) * F.lit(100.0)
    return r.agg(F.try_divide(hits, F.count(F.lit(1))).alias("cache_hit_pct"))


def avg_session_cost(r: DataFrame) -> DataFrame:
    """Exact total cost over the number of distinct sessions; 0.0 for none."""
    agg = r.agg(exact_cost().alias("cost"), F.count_distinct("session_id").alias("sessions"))
    return agg.select(F.coalesce(F.try_divide(F.col("cost").cast("double"), F.col("sessions")),
                                 F.lit(0.0)).alias("avg_session_cost"))


def model_usage(r: DataFrame) -> DataFrame:
    """Requests per short model name with its percentage share, most used first."""
    total = r.select(F.count(F.lit(1))).scalar()
    return (r.groupBy("model").agg(F.count(F.lit(1)).alias("requests"))
            .select("model", "requests", (F.col("requests") * F.lit(100.0) / total).alias("pct"))
            .orderBy(F.desc("requests"), F.asc("model")))


def daily_cost(r: DataFrame) -> DataFrame:
    """Exact cost per record date, ascending; rows without a date are dropped."""
    return (r.where(F.col("date").isNotNull())
            .groupBy("date").agg(as_double(exact_cost()).alias("cost_usd"))
            .orderBy("date"))


def token_split(r: DataFrame) -> DataFrame:
    """Two rows: input (prompt) and output (completion) token totals."""
    sums = r.agg(long_sum("prompt_tokens").alias("p"), long_sum("completion_tokens").alias("c"))
    return sums.select(F.inline(F.array(
        F.struct(F.lit("Input (prompt)").alias("Type"), F.col("p").alias("Tokens")),
        F.struct(F.lit("Output (completion)").alias("Type"), F.col("c").alias("Tokens")),
    )))


def requests_by_source(in_range: DataFrame) -> DataFrame:
    """Requests per source over the date range (no source filter), most first."""
    return (in_range.groupBy("source").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc("source")))


def user_spend(r: DataFrame) -> DataFrame:
    """Exact cost and request count per user."""
    return r.groupBy("user").agg(as_double(exact_cost()).alias("total_cost"),
                                 F.count(F.lit(1)).alias("requests"))


def top_users_by_spend(r: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` biggest spenders (ties by user), listed in ascending spend."""
    return top_spenders(user_spend(r), k)


def top_spenders(users: DataFrame, k: int = TOP_K) -> DataFrame:
    """:func:`top_users_by_spend` from :func:`user_spend`."""
    top = users.orderBy(F.desc("total_cost"), F.asc("user")).limit(k)
    return top.orderBy(F.asc("total_cost"), F.desc("user"))


def top_users_by_calls(r: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` users with the most requests (ties by user), most first."""
    return (user_spend(r).orderBy(F.desc("requests"), F.asc("user")).limit(k)
            .select("user", "requests", "total_cost"))


def latency_histogram(r: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Requests per duration bin and cache_hit, on ``bins`` bins shared by both
    groups.  Durations are binned in whole microseconds between the overall
    minimum and maximum (one scalar subquery); empty bins are absent."""
    timed = (r.where(F.col("duration_s").isNotNull())
             .select("cache_hit", F.round(F.col("duration_s") * F.lit(1_000_000.0)).cast("bigint").alias("x")))
    bounds = timed.select(F.struct(F.min("x").alias("lo"), F.max("x").alias("hi"))).scalar()
    framed = timed.withColumn("b", bounds).select(
        "cache_hit", "x", F.col("b.lo").alias("lo"), (F.col("b.hi") - F.col("b.lo")).alias("span"))
    bin_index = F.least(F.lit(bins - 1),
                        F.floor((F.col("x") - F.col("lo")) * F.lit(bins) / F.greatest(F.col("span"), F.lit(1))))
    counted = (framed.groupBy("cache_hit", bin_index.cast("int").alias("bin"), "lo", "span")
               .agg(F.count(F.lit(1)).alias("requests")))

    def edge(b):
        return (F.col("lo") + b * F.col("span") / F.lit(float(bins))) / F.lit(1_000_000.0)

    return counted.select("cache_hit", "bin", edge(F.col("bin")).alias("bin_lo"),
                          edge(F.col("bin") + 1).alias("bin_hi"), "requests")


LISTING_COLUMNS = ["date", "user", "model", "cost_usd", "prompt_tokens", "completion_tokens",
                   "turns", "source", "cache_hit", "duration_s", "session_id"]


def record_listing(r: DataFrame) -> DataFrame:
    """Every row with the display columns, newest date first (null dates
    last), ties by request_id, then by the remaining display columns so the
    order is fully determined.  A distributed sort; nothing is collected."""
    rest = [F.asc_nulls_last(c) for c in LISTING_COLUMNS if c != "date"]
    return (r.orderBy(F.desc_nulls_last("date"), F.asc("request_id"), *rest)
            .select(*LISTING_COLUMNS))


def hourly_usage(r: DataFrame) -> DataFrame:
    """Requests, exact cost and total tokens per UTC hour of ``start_time`` and
    source, in time order; rows without a start time are left out.  The hour
    is cut from epoch microseconds, so it does not depend on the session's
    time zone."""
    hour_micros = F.lit(3_600_000_000)
    utc_hour = F.timestamp_micros(F.floor(F.unix_micros("start_time") / hour_micros) * hour_micros)
    return (r.where(F.col("start_time").isNotNull())
            .groupBy(utc_hour.alias("hour"), "source")
            .agg(F.count(F.lit(1)).alias("requests"),
                 as_double(exact_cost()).alias("cost_usd"),
                 long_sum("total_tokens").alias("total_tokens"))
            .orderBy("hour", "source"))


def cost_by_user_model(r: DataFrame) -> DataFrame:
    """Exact spend, requests and total tokens per (user, model) pair, biggest
    spend first (ties by user, then model): the charge-back table."""
    return (r.groupBy("user", "model")
            .agg(as_double(exact_cost()).alias("cost_usd"),
                 F.count(F.lit(1)).alias("requests"),
                 long_sum("total_tokens").alias("total_tokens"))
            .orderBy(F.desc("cost_usd"), F.asc("user"), F.asc("model")))


def cache_savings(r: DataFrame) -> DataFrame:
    """Per short model name: requests, requests served from cache, their share
    in percent, and the exact cost logged for cached and for uncached
    requests, most requests first (ties by model)."""
    hit = F.col("cache_hit")
    return (r.groupBy("model")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(hit).alias("cache_hits"),
                 as_double(exact_cost(F.when(hit, F.col("cost_usd")))).alias("cached_cost_usd"),
                 as_double(exact_cost(F.when(~hit, F.col("cost_usd")))).alias("uncached_cost_usd"))
            .select("model", "requests", "cache_hits",
                    (F.col("cache_hits") * F.lit(100.0) / F.col("requests")).alias("hit_pct"),
                    "cached_cost_usd", "uncached_cost_usd")
            .orderBy(F.desc("requests"), F.asc("model")))


def active_users_daily(r: DataFrame) -> DataFrame:
    """Per record date: distinct users active that day, and users whose first
    request in the report input falls on that day.  Rows without a date are
    left out; dates in ascending order."""
    dated = r.where(F.col("date").isNotNull()).select("user", "date")
    active = dated.groupBy("date").agg(F.count_distinct("user").alias("active_users"))
    first_seen = (dated.groupBy("user").agg(F.min("date").alias("date"))
                  .groupBy("date").agg(F.count(F.lit(1)).alias("new_users")))
    return (active.join(first_seen, "date", "left")
            .select("date", "active_users",
                    F.coalesce(F.col("new_users"), F.lit(0).cast("bigint")).alias("new_users"))
            .orderBy("date"))


def cost_per_thousand_tokens(r: DataFrame) -> DataFrame:
    """Per short model name and record date: exact cost, total tokens and the
    cost per thousand total tokens (null when no tokens were logged), to spot
    price changes.  Rows without a date are left out."""
    agg = (r.where(F.col("date").isNotNull())
           .groupBy("model", "date")
           .agg(as_double(exact_cost()).alias("cost_usd"), long_sum("total_tokens").alias("total_tokens")))
    per_k = F.try_divide(F.col("cost_usd") * F.lit(1000.0), F.col("total_tokens"))
    return (agg.select("model", "date", "cost_usd", "total_tokens",
                       F.when(F.col("total_tokens") > 0, per_k).alias("cost_per_1k_tokens"))
            .orderBy("model", "date"))


def source_share_daily(clean: DataFrame) -> DataFrame:
    """Per record date, each client source's share of requests and of cost.

    Takes rows before the source filter, so the safety bot counts.  Rows without
    a date are left out; a day without cost gives shares of cost of 0.
    """
    per_source = (clean.where(F.col("date").isNotNull()).groupBy("date", "source")
                  .agg(F.count(F.lit(1)).alias("requests"), exact_cost().alias("cost")))
    day = Window.partitionBy("date")
    cost, day_cost = as_double(F.col("cost")), as_double(F.sum("cost").over(day))
    return per_source.select(
        "date", "source", "requests", cost.alias("cost_usd"),
        (F.col("requests") * F.lit(100.0) / F.sum("requests").over(day)).alias("request_pct"),
        F.when(day_cost == 0, F.lit(0.0)).otherwise(cost * F.lit(100.0) / day_cost).alias("cost_pct"))


def model_latency(r: DataFrame) -> DataFrame:
    """Per model and cache hit: requests, and the median, 95th and 99th percentile and maximum of their duration.

    A percentile is the smallest duration that occurs with at least that share
    of the rows no larger.  Equal durations are counted first and then ranked
    within each whole second, so no task holds all durations of a busy model.
    """
    group = ["model", "cache_hit"]
    values = (r.where(F.col("duration_s").isNotNull())
              .groupBy(*group, F.floor("duration_s").alias("second"), "duration_s").agg(F.count(F.lit(1)).alias("n")))
    seconds = values.groupBy(*group, "second").agg(F.sum("n").alias("n"))
    whole = Window.partitionBy(*group)
    seconds = seconds.select(*group, "second", F.sum("n").over(whole).alias("requests"),
                             (F.sum("n").over(whole.orderBy("second")) - F.col("n")).alias("before"))
    within = Window.partitionBy(*group, "second").orderBy("duration_s")
    ranked = (values.withColumn("so_far", F.sum("n").over(within)).join(seconds, [*group, "second"])
              .withColumn("rank", F.col("before") + F.col("so_far")))
    return ranked.groupBy(*group).agg(
        F.max("requests").alias("requests"),
        *(F.min(F.when(F.col("rank") * 100 >= F.col("requests") * p, F.col("duration_s"))).alias(f"p{p}_s") for p in (50, 95, 99)),
        F.max("duration_s").alias("max_s"))


def user_spend_jumps(r: DataFrame) -> DataFrame:
    """Per user and record date: the cost, the daily average of the seven days before, and their ratio.

    Days without requests count as zero.  The ratio is null where the average
    is zero.  Rows without a date are left out.
    """
    daily = r.where(F.col("date").isNotNull()).groupBy("user", "date").agg(exact_cost().alias("cost"))
    week_before = Window.partitionBy("user").orderBy(F.unix_date("date")).rangeBetween(-7, -1)
    usual = as_double(F.sum("cost").over(week_before)) / F.lit(7.0)
    return (daily.select("user", "date", as_double(F.col("cost")).alias("cost_usd"), usual.alias("usual_cost"))
            .withColumn("ratio", F.try_divide("cost_usd", "usual_cost")))


def user_retention(r: DataFrame) -> DataFrame:
    """Of the users first seen in each week, how many were active in that and each later week.

    Weeks start on Monday.  Rows without a date are left out.
    """
    active = r.where(F.col("date").isNotNull()).select("user", F.trunc("date", "week").alias("week")).distinct()
    active = active.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user")))
    weeks_after = F.floor(F.date_diff("week", "cohort_week") / 7)
    counts = active.groupBy("cohort_week", weeks_after.alias("weeks_after")).agg(F.count(F.lit(1)).alias("users"))
    started = F.max(F.when(F.col("weeks_after") == 0, F.col("users"))).over(Window.partitionBy("cohort_week"))
    return (counts.withColumn("cohort_users", started)
            .withColumn("retained_pct", F.col("users") * F.lit(100.0) / F.col("cohort_users")))
