"""Finding measurements that a place's sensor is unlikely to have made.

A place is a city name with its coordinates, since different places share names. Its readings
of one minute are one observation, with the highest amount of each pollutant. An observation
is compared with the ones before and after it. Places are cut into slices of time for that;
only the first and last observation of each slice travel to its neighbours, so a place that
reports very often is no single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqflow.operators.summaries import POLLUTANTS, SLICE_MINUTES, minute_of
from aqflow.settings import checkpoint_root

PLACE = ("city", "lat", "lon")
SPIKE_FACTOR = 5.0  # a spike is above this many times both its neighbours
SPIKE_AMOUNT = 20.0  # and at least this many micrograms per cubic metre
NEAR_MINUTES = 24 * 60  # neighbours further away don't tell a spike
STUCK_OBSERVATIONS = 3  # a sensor that repeats all its amounts so often is stuck


def suspect_observations(readings: DataFrame, slice_minutes: int = SLICE_MINUTES) -> DataFrame:
    """The observations with at least one problem: place, observed_at, readings and problems.

    readings: the stored fields. Those without a real date and time are left out. problems
    lists, separated by commas:

    * ``not_finite``: an amount is NaN or infinite;
    * ``negative``: an amount is below zero;
    * ``fine_over_coarse``: more fine particles than coarse ones, which include them;
    * ``spike``: an amount far above the ones before and after it, both at most a day away;
    * ``stuck``: one of several observations in a row with all amounts the same.
    """
    checkpoint_root(readings.sparkSession)
    observed = (
        readings.withColumn("minute", minute_of(F.col("date"), F.col("time")))
        .where("minute is not null")
        .groupBy(*PLACE, "minute")
        .agg(F.count("*").alias("readings"), F.array(*[F.max(f).cast("double") for f in POLLUTANTS]).alias("amounts"))
        .withColumn("slice", F.floor(F.col("minute") / slice_minutes))
    )
    compared = _compared(observed)
    runs = compared.groupBy(*PLACE, "run").agg((F.count("*") >= STUCK_OBSERVATIONS).alias("stuck")).where("stuck")
    problems = {
        "not_finite": F.exists("amounts", lambda a: ~_finite(a)),
        "negative": F.exists("amounts", lambda a: a < 0),
        "fine_over_coarse": _more_fine_than_coarse(),
        "spike": _spike(),
        "stuck": F.col("stuck"),
    }
    found = F.concat_ws(",", *[F.when(problem, name) for name, problem in problems.items()])
    return (
        compared.join(runs, [*PLACE, "run"], "left")
        .select(*PLACE, F.timestamp_seconds(F.col("minute") * 60).alias("observed_at"), "readings", found.alias("problems"))
        .where("problems != ''")
    )


def _compared(observed: DataFrame) -> DataFrame:
    """Adds what each observation is compared with.

    `previous` and `next` are minute and amounts of the place's neighbouring observations, and
    `run` is the minute since which the place has reported the same amounts. All three are
    found within slices first; what they miss there comes from one row per slice.
    """
    own = F.struct("minute", "amounts")
    in_slice = Window.partitionBy(*PLACE, "slice").orderBy("minute")
    changed = F.when(F.col("previous.amounts") != F.col("amounts"), F.col("minute"))
    rows = (
        observed.withColumns({"previous": F.lag(own).over(in_slice), "next": F.lead(own).over(in_slice)})
        .withColumn("changed", changed)
        .withColumn("run", F.max("changed").over(in_slice))
        .drop("changed")
        .checkpoint()
    )
    by_slice = Window.partitionBy(*PLACE).orderBy("slice")
    continued = F.col("before.amounts").eqNullSafe(F.col("first.amounts"))
    earlier = F.max(F.greatest("starts", "run")).over(by_slice.rowsBetween(Window.unboundedPreceding, -1))
    slices = (
        rows.groupBy(*PLACE, "slice")
        .agg(F.min(own).alias("first"), F.max(own).alias("last"), F.max("run").alias("run"))
        .withColumns({"before": F.lag("last").over(by_slice), "after": F.lead("first").over(by_slice)})
        .withColumn("starts", F.when(~continued, F.col("first.minute")))
        .select(*PLACE, "slice", "before", "after", F.coalesce("starts", earlier).alias("run_before"))
    )
    return (
        rows.join(slices, [*PLACE, "slice"])
        .withColumns(
            {
                "previous": F.coalesce("previous", "before"),
                "next": F.coalesce("next", "after"),
                "run": F.coalesce("run", "run_before"),
            }
        )
        .drop("before", "after", "run_before")
    )


def _finite(amount: Column) -> Column:
    return F.abs(amount) < float("inf")  # NaN is above infinity


def _more_fine_than_coarse() -> Column:
    fine, coarse = (F.col("amounts")[POLLUTANTS.index(f)] for f in ("fine_particles2_5", "coarse_particles10"))
    return _finite(fine) & _finite(coarse) & (fine > coarse)


def _spike() -> Column:
    near = (F.col("minute") - F.col("previous.minute") <= NEAR_MINUTES) & (F.col("next.minute") - F.col("minute") <= NEAR_MINUTES)
    triples = F.arrays_zip("amounts", F.col("previous.amounts").alias("previous"), F.col("next.amounts").alias("next"))
    above = F.exists(
        triples,
        lambda t: _finite(t["amounts"])
        & (t["amounts"] >= SPIKE_AMOUNT)
        & (t["amounts"] > SPIKE_FACTOR * F.greatest(t["previous"], t["next"])),
    )
    return near & above
