"""Order lifecycle commands, order line items and period-over-period order volumes."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tessera.operators.aggregates import first_last_by_time, lifecycle, observe_metrics, tee_side_records
from tessera.operators.joins import previous_period_join
from tessera.operators.ranking import nest_sorted, with_next
from tessera.session import job_dir
from tessera.sources.tables import read_table, stream_table
from tessera.streaming.runner import run, with_trigger

log = logging.getLogger(__name__)


def order_first_last(spark: SparkSession, root: str) -> DataFrame:
    """Per order, the earliest and latest command time and the command at each."""
    cmds = read_table(spark, root, "order_commands")
    return first_last_by_time(cmds, ["id"], "system_create_ts", "command_type")


def order_lifecycle_durations(spark: SparkSession, root: str) -> DataFrame:
    """Per order: commands, amends, first and last time, lifetime in seconds, final command."""
    cmds = read_table(spark, root, "order_commands")
    return lifecycle(cmds, "id", "system_create_ts", "command_type", "Amend")


def order_final_states(spark: SparkSession, root: str) -> DataFrame:
    """How many orders ended in each final command, and their mean lifetime in seconds.

    An order's final command is its last one by time (ties: the larger command
    text); orders without a timed command are not counted.
    """
    lives = order_lifecycle_durations(spark, root)
    return lives.groupBy(F.col("last_command")).agg(
        F.count(F.lit(1)).alias("orders"), F.avg("lifetime_seconds").alias("mean_lifetime_seconds"))


def order_command_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Per pair of commands that follow each other in an order: steps, orders and mean seconds between them."""
    commands = (read_table(spark, root, "order_commands")
                .where("system_create_ts IS NOT NULL AND command_type IS NOT NULL").distinct())
    order = ["system_create_ts", "command_type"]
    steps = with_next(commands, ["id"], order, order, F.to_date("system_create_ts")).where("next IS NOT NULL")
    micros = F.unix_micros("next.system_create_ts") - F.unix_micros("system_create_ts")
    return steps.groupBy(F.col("command_type").alias("from_command"), F.col("next.command_type").alias("to_command")).agg(
        F.count(F.lit(1)).alias("steps"), F.count_distinct("id").alias("orders"),
        F.avg(micros / F.lit(1_000_000.0)).alias("avg_seconds"))


def order_commands_observed(spark: SparkSession, root: str) -> DataFrame:
    """Order commands written through unchanged while row count, null times, a long sum and
    the id total are observed; the metrics are logged once the write completes."""
    cmds = read_table(spark, root, "order_commands")
    observed, observation = observe_metrics(cmds, "order_commands", {
        "rows": F.count(F.lit(1)),
        "null_times": F.count_if(F.col("system_create_ts").isNull()),
        "twos": F.sum(F.lit(2).cast("bigint")),
        "id_sum": F.sum("id"),
    })
    out = job_dir(spark, "order-commands")
    observed.write.mode("overwrite").parquet(out)
    metrics = observation.get
    log.info("order_commands metrics: %s", metrics)
    spark.createDataFrame([metrics], "rows bigint, null_times bigint, twos bigint, id_sum bigint") \
        .write.mode("overwrite").parquet(f"{out}_metrics")
    return spark.read.parquet(out)


def order_commands_side_records(spark: SparkSession, root: str) -> DataFrame:
    """All commands to the main sink; commands typed exactly 'Rejected' also to a side sink."""
    cmds = read_table(spark, root, "order_commands")
    base = job_dir(spark, "order-commands-tee")
    tee_side_records(cmds, F.col("command_type") == "Rejected", f"{base}/main", f"{base}/rejected")
    return spark.read.parquet(f"{base}/rejected")


INTAKE_TOTALS = "commands bigint, null_times bigint, null_types bigint, rejected bigint"


def take_in_commands(spark: SparkSession, stream: DataFrame, base: str, trigger: str | None = None,
                     stop_after_batches: int | None = None, until_caught_up: bool = False) -> None:
    """Pass order commands on to ``<base>/commands`` as they come, and rejected ones also to ``<base>/rejected`` for review.

    Totals are observed while a batch is written and stored with it, so they can be read at any time with
    :func:`intake_totals` and go on after a restart.  A batch that is repeated after a failure replaces all that it wrote.

    By default the available input is processed and the job ends.  With a ``trigger`` such as ``"1 second"`` it runs until it
    is stopped, after ``stop_after_batches`` batches or ``until_caught_up``.
    """
    spark.createDataFrame([], INTAKE_TOTALS).write.mode("ignore").parquet(f"{base}/totals/batch_id=-1")
    rejected = F.col("command_type") == "Rejected"

    def write(batch: DataFrame, batch_id: int) -> None:
        observed, totals = observe_metrics(batch, f"commands-{batch_id}", {
            "commands": F.count(F.lit(1)), "null_times": F.count_if(F.col("system_create_ts").isNull()),
            "null_types": F.count_if(F.col("command_type").isNull()), "rejected": F.count_if(rejected)})
        tee_side_records(observed, rejected, f"{base}/commands/batch_id={batch_id}", f"{base}/rejected/batch_id={batch_id}")
        spark.createDataFrame([totals.get], INTAKE_TOTALS).write.mode("overwrite").parquet(f"{base}/totals/batch_id={batch_id}")

    query = with_trigger(stream.writeStream.option("checkpointLocation", f"{base}/checkpoint").foreachBatch(write), trigger)
    run(query.start(), stop_after_batches, until_caught_up=until_caught_up)


def intake_totals(spark: SparkSession, base: str) -> DataFrame:
    """The totals of all batches so far, one row per metric."""
    names = [field.split()[0] for field in INTAKE_TOTALS.split(", ")]
    totals = spark.read.schema(INTAKE_TOTALS).parquet(f"{base}/totals").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name) for name in names])
    return totals.unpivot([], names, "metric", "value")


def order_intake_job(spark: SparkSession, root: str) -> DataFrame:
    """Totals of the whole command stream: commands, null times, null types and rejected commands."""
    base = job_dir(spark, "order-intake")
    take_in_commands(spark, stream_table(spark, root, "order_commands"), base)
    return intake_totals(spark, base)


def open_by_hour(lives: DataFrame) -> DataFrame:
    """Per UTC hour in which something opens or closes: open at its start, opened, closed, and the most open at one instant.

    ``lives`` has ``first_ts`` and ``last_ts``, both included.  Running counts are taken inside minutes,
    carried over from minute to minute and from hour to hour, so a busy hour spreads over many tasks.
    """
    instants = (lives.select(F.inline(F.array(
        F.struct(F.unix_micros("first_ts").alias("at"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(F.unix_micros("last_ts").alias("at"), F.lit(0).alias("opened"), F.lit(1).alias("closed")))))
        .groupBy("at").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
        .withColumns({"minute": F.floor(F.col("at") / 60_000_000), "hour": F.floor(F.col("at") / 3_600_000_000)}))

    def earlier(*keys: str) -> Window:
        *within, order = keys
        return Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)

    def left_open(window) -> Column:
        return F.coalesce(F.sum(F.col("opened") - F.col("closed")).over(window), F.lit(0))

    minutes = instants.groupBy("hour", "minute").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    # One row per hour: as many as the time span has hours, however many orders there are.
    hours = minutes.groupBy("hour").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed")).withColumn(
        "open_at_start", left_open(earlier("hour")))
    carried = minutes.select("minute", left_open(earlier("hour", "minute")).alias("carried"))
    # An order that closes at an instant is still open then.
    peaks = (instants.withColumn("running", left_open(earlier("minute", "at")) + F.col("opened"))
             .groupBy("hour", "minute").agg(F.max("running").alias("running")).join(carried, "minute")
             .groupBy("hour").agg(F.max(F.col("carried") + F.col("running")).alias("peak")))
    return hours.join(peaks, "hour").select(
        F.timestamp_micros(F.col("hour") * 3_600_000_000).alias("hour_start"), "open_at_start", "opened", "closed",
        (F.col("open_at_start") + F.greatest(F.col("peak"), F.lit(0))).alias("peak_open"))


def orders_open_hourly(spark: SparkSession, root: str) -> DataFrame:
    """How many orders were open at once, hour by hour, with each hour's peak."""
    lives = (read_table(spark, root, "order_commands").where("system_create_ts IS NOT NULL").groupBy("id")
             .agg(F.min("system_create_ts").alias("first_ts"), F.max("system_create_ts").alias("last_ts")))
    return open_by_hour(lives)


def order_items_project(spark: SparkSession, root: str) -> DataFrame:
    """Per order, its line items as a sorted list of (line number, part, quantity).

    Only the kept fields are read and nested, so the other item columns never
    reach the shuffle.
    """
    items = read_table(spark, root, "lineitem")
    return nest_sorted(items, ["l_orderkey"], ["l_linenumber", "l_partkey", "l_quantity"], "items")


def order_volume_by_period(orders: DataFrame) -> DataFrame:
    """Order count per priority and calendar year, labelled ``Y-YY`` (YY = last digits of Y+1)."""
    year = F.year("o_orderdate")
    return (orders.where(F.col("o_orderdate").isNotNull() & F.col("o_orderpriority").isNotNull())
            .groupBy("o_orderpriority", year.alias("_y_")).agg(F.count(F.lit(1)).alias("volume"))
            .select("o_orderpriority",
                    F.format_string("%d-%02d", F.col("_y_"), (F.col("_y_") + 1) % 100).alias("duration"),
                    "volume"))


def period_over_period(spark: SparkSession, root: str) -> DataFrame:
    """Each priority's yearly order volume next to the previous period's."""
    volumes = order_volume_by_period(read_table(spark, root, "orders"))
    return previous_period_join(volumes, "duration", ["volume"], ["o_orderpriority"])


ORDER_FIRST_LAST_SQL = """
WITH t AS (SELECT * FROM order_commands WHERE system_create_ts IS NOT NULL),
lo AS (SELECT id, system_create_ts AS min_system_create_ts, command_type AS min_command_type FROM t
       QUALIFY row_number() OVER (PARTITION BY id ORDER BY system_create_ts, command_type NULLS FIRST) = 1),
hi AS (SELECT id, system_create_ts AS max_system_create_ts, command_type AS max_command_type FROM t
       QUALIFY row_number() OVER (PARTITION BY id ORDER BY system_create_ts DESC, command_type DESC NULLS LAST) = 1)
SELECT ids.id, min_system_create_ts, min_command_type, max_system_create_ts, max_command_type
FROM (SELECT DISTINCT id FROM order_commands) ids LEFT JOIN lo USING (id) LEFT JOIN hi USING (id)
"""

ORDER_LIFECYCLE_DURATIONS_SQL = """
WITH t AS (SELECT * FROM order_commands WHERE system_create_ts IS NOT NULL),
hi AS (SELECT id, command_type AS last_command FROM t
       QUALIFY row_number() OVER (PARTITION BY id ORDER BY system_create_ts DESC, command_type DESC NULLS LAST) = 1),
a AS (SELECT id, count(*) AS n_commands, count(*) FILTER (WHERE command_type = 'Amend') AS n_amends,
             min(system_create_ts) AS first_ts, max(system_create_ts) AS last_ts FROM t GROUP BY id)
SELECT a.id, n_commands, n_amends, first_ts, last_ts,
       (epoch_us(last_ts) - epoch_us(first_ts)) / 1000000.0 AS lifetime_seconds, last_command
FROM a JOIN hi USING (id)
"""

ORDER_COMMANDS_OBSERVED_SQL = "SELECT id, command_type, system_create_ts FROM order_commands"

ORDER_COMMANDS_SIDE_RECORDS_SQL = (
    "SELECT id, command_type, system_create_ts FROM order_commands WHERE command_type = 'Rejected'")

ORDER_ITEMS_PROJECT_SQL = """
SELECT l_orderkey,
       array_agg({'l_linenumber': l_linenumber, 'l_partkey': l_partkey, 'l_quantity': l_quantity}
                 ORDER BY l_linenumber NULLS FIRST, l_partkey NULLS FIRST, l_quantity NULLS FIRST) AS items
FROM lineitem GROUP BY l_orderkey
"""

PERIOD_OVER_PERIOD_SQL = """
WITH v AS (SELECT o_orderpriority, year(o_orderdate) AS y, count(*) AS volume FROM orders
           WHERE o_orderdate IS NOT NULL AND o_orderpriority IS NOT NULL GROUP BY 1, 2),
p AS (SELECT o_orderpriority, y, (y + 1) % 100 AS e, printf('%d-%02d', y, (y + 1) % 100) AS duration, volume FROM v)
SELECT c.o_orderpriority, c.duration, c.volume, p.duration AS duration_prev, p.volume AS volume_prev
FROM p c JOIN p ON c.o_orderpriority = p.o_orderpriority AND c.y = p.y + 1 AND c.e = p.e + 1
"""

ORDER_FINAL_STATES_SQL = f"""
SELECT last_command, count(*) AS orders, avg(lifetime_seconds) AS mean_lifetime_seconds
FROM ({ORDER_LIFECYCLE_DURATIONS_SQL}) GROUP BY last_command
"""

ORDER_COMMAND_TRANSITIONS_SQL = """
WITH c AS (SELECT DISTINCT id, command_type, system_create_ts AS ts FROM order_commands
           WHERE command_type IS NOT NULL AND system_create_ts IS NOT NULL),
n AS (SELECT *, lead(command_type) OVER w AS to_command, lead(ts) OVER w AS later FROM c
      WINDOW w AS (PARTITION BY id ORDER BY ts, command_type))
SELECT command_type AS from_command, to_command, count(*) AS steps, count(DISTINCT id) AS orders,
       avg((epoch_us(later) - epoch_us(ts)) / 1000000.0) AS avg_seconds
FROM n WHERE to_command IS NOT NULL GROUP BY ALL
"""

ORDER_INTAKE_JOB_SQL = """
WITH t AS (SELECT count(*) AS commands, count(*) FILTER (system_create_ts IS NULL) AS null_times,
                  count(*) FILTER (command_type IS NULL) AS null_types, count(*) FILTER (command_type = 'Rejected') AS rejected
           FROM order_commands)
UNPIVOT t ON commands, null_times, null_types, rejected INTO NAME metric VALUE value
"""

ORDERS_OPEN_HOURLY_SQL = """
WITH o AS (SELECT min(system_create_ts) AS a, max(system_create_ts) AS b FROM order_commands WHERE system_create_ts IS NOT NULL GROUP BY id),
h AS (SELECT date_trunc('hour', a) AS hour_start FROM o UNION SELECT date_trunc('hour', b) FROM o),
p AS (SELECT date_trunc('hour', t) AS hour_start, max(n) AS n FROM (
        SELECT t, (SELECT count(*) FROM o WHERE a <= t AND b >= t) AS n FROM (SELECT a AS t FROM o UNION SELECT hour_start FROM h))
      GROUP BY 1)
SELECT hour_start, (SELECT count(*) FROM o WHERE a < hour_start AND b >= hour_start) AS open_at_start,
       (SELECT count(*) FROM o WHERE date_trunc('hour', a) = hour_start) AS opened,
       (SELECT count(*) FROM o WHERE date_trunc('hour', b) = hour_start) AS closed, n AS peak_open
FROM h JOIN p USING (hour_start)
"""
