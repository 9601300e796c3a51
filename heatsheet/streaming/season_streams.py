"""Streaming versions of the season's cleaning and scoring.

* Nominations: repaired as they arrive, one kept row per (swimmer, meet
  event), the one typed first even when it arrives after a later one; the
  raw rows per key are counted in the same state.
* Lane results: a swimmer keyed into two lanes of a race keeps the lane with
  the lowest sheet position; season points and the division leaderboard are
  computed from that state with the static cleaned lookups.
* Late corrections: corrected times carry the day they were submitted. Those
  submitted after the cut-off (a number of days after the meet) are rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from heatsheet.functions import normalize_date, normalize_id
from heatsheet.plans.reports import group_leaderboard
from heatsheet.plans.season import Season, season_points
from heatsheet.sources.store import TableSet, list_children, parquet_writer
from heatsheet.spec import SPECS
from heatsheet.streaming.changelog import compact_state, current_state, start_keyed_state

NOMINATION_KEYS = ["swimmerID", "racemeetEventInstanceID"]
LANE_KEYS = ["raceInstanceID", "swimmerID"]
NOMINATION_COLUMNS = SPECS["nominations"].column_names
LANE_COLUMNS = SPECS["race_lanes"].column_names


# nominations --------------------------------------------------------------------


def repaired_nominations(raw: DataFrame) -> DataFrame:
    """Raw nominations with repaired IDs and dates, each as the first row of its key so far."""
    repaired = raw.withColumn("swimmerID", normalize_id("swimmerID")).withColumn("dateNominated", normalize_date("dateNominated"))
    return repaired.select(*NOMINATION_KEYS, F.struct(*NOMINATION_COLUMNS).alias("kept"), F.lit(1).cast("long").alias("raw_rows"))


def nomination_state(rows: DataFrame) -> DataFrame:
    """Per (repaired swimmer, meet event): the first-typed row and the raw rows received."""
    return rows.groupBy(*NOMINATION_KEYS).agg(F.min_by("kept", "kept.row_no").alias("kept"), F.sum("raw_rows").alias("raw_rows"))


def start_nomination_stream(raw_stream: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    return start_keyed_state(repaired_nominations(raw_stream), nomination_state, root, checkpoint, available_now=available_now)


_NOM_STATE_SCHEMA = (
    "swimmerID string, racemeetEventInstanceID string, "
    "kept struct<nominationInstanceID: string, dateNominated: string, racemeetEventInstanceID: string, "
    "swimmerID: string, row_no: bigint>, raw_rows bigint"
)


def stored_nominations(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned nominations table as kept by the stream so far."""
    state = current_state(spark, root, nomination_state, _NOM_STATE_SCHEMA)
    return state.select(*[F.col("kept")[c].alias(c) for c in NOMINATION_COLUMNS])


def compact_nominations(spark: SparkSession, root: str) -> None:
    compact_state(spark, root, nomination_state, _NOM_STATE_SCHEMA)


def nomination_counts(spark: SparkSession, root: str, meet_events: DataFrame) -> DataFrame:
    """Per meet event: kept nominations, raw rows received and distinct kept swimmers (0 when none)."""
    state = current_state(spark, root, nomination_state, _NOM_STATE_SCHEMA)
    per_event = state.groupBy("racemeetEventInstanceID").agg(
        F.count("*").alias("nominations"), F.sum("raw_rows").alias("raw_rows"), F.count("swimmerID").alias("swimmers")
    )
    out = meet_events.select("racemeetEventInstanceID").join(per_event, "racemeetEventInstanceID", "left")
    return out.select(
        "racemeetEventInstanceID",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("nominations", "raw_rows", "swimmers")],
    )


# lane results -------------------------------------------------------------------


def occupied_lanes(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("swimmerID").isNotNull()).select(*LANE_KEYS, F.struct(*LANE_COLUMNS).alias("kept"))


def lane_state(rows: DataFrame) -> DataFrame:
    """Per (race, swimmer) among occupied lanes: the lane with the lowest sheet position; dealt out by race, for the join to races."""
    return rows.repartition("raceInstanceID").groupBy(*LANE_KEYS).agg(F.min_by("kept", "kept.row_no").alias("kept"))


_LANE_STATE_SCHEMA = (
    "raceInstanceID string, swimmerID string, kept struct<raceLaneInstanceID: string, "
    "timeTakenToCompleteRace: double, raceInstanceID: string, laneTypeID: string, swimmerID: string, "
    "resultTypeID: string, row_no: bigint>"
)


def stored_lanes(spark: SparkSession, root: str) -> DataFrame:
    """Occupied lanes as repaired so far (cleared duplicates no longer hold a swimmer, so they are absent)."""
    state = current_state(spark, root, lane_state, _LANE_STATE_SCHEMA)
    return state.select(*[F.col("kept")[c].alias(c) for c in LANE_COLUMNS])


def season_with_streamed_lanes(static: Season, spark: SparkSession, root: str) -> Season:
    tables = dict(static.cleaned)
    tables["race_lanes"] = stored_lanes(spark, root)
    return Season.from_cleaned(spark, tables)


def live_season_points(static: Season, spark: SparkSession, root: str) -> DataFrame:
    return season_points(season_with_streamed_lanes(static, spark, root))


def start_lane_stream(
    raw_stream: DataFrame,
    static: Season,
    root: str,
    checkpoint: str,
    publish_leaderboard: bool = False,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the lane-results stream; optionally publish the division leaderboard after each batch."""
    spark = raw_stream.sparkSession
    board = TableSet(spark, f"{root}/leaderboard")

    def publish(batch_id: int) -> None:
        current = group_leaderboard(season_with_streamed_lanes(static, spark, root))
        board.commit({"leaderboard": parquet_writer(current)})

    return start_keyed_state(
        occupied_lanes(raw_stream), lane_state, root, checkpoint, after_batch=publish if publish_leaderboard else None, available_now=available_now
    )


def published_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return TableSet(spark, f"{root}/leaderboard").read("leaderboard")


# late corrections -----------------------------------------------------------------


def lane_meet_dates(static: Season) -> DataFrame:
    t = static.cleaned
    me = static.lookup("meet_events").select("racemeetEventInstanceID", "racemeetInstanceID")
    meets = static.lookup("meets").select("racemeetInstanceID", "racemeetDate")
    races = t["races"].select("raceInstanceID", "racemeetEventInstanceID").join(me, "racemeetEventInstanceID").join(meets, "racemeetInstanceID")
    return t["race_lanes"].select("raceLaneInstanceID", "raceInstanceID").join(races, "raceInstanceID").select(
        "raceLaneInstanceID", "racemeetDate"
    )


def start_correction_stream(corrections: DataFrame, static: Season, root: str, checkpoint: str, cutoff_days: int = 3) -> StreamingQuery:
    """Decide on corrections (``raceLaneInstanceID, time_seconds, submitted``) as they arrive and store them under ``root``.

    A correction is applied if it was submitted at most ``cutoff_days`` after its meet, whenever it arrives. That
    can be told from the correction alone, so the stream keeps no state, of past meets or others, and nothing sent in time
    can be too late for it. A batch that is repeated after a stop replaces its own files.
    """
    in_time = F.col("submitted") <= F.date_add("racemeetDate", cutoff_days)
    decided = corrections.join(lane_meet_dates(static), "raceLaneInstanceID").select(
        "raceLaneInstanceID", "time_seconds", "submitted", F.when(in_time, "applied").otherwise("rejected").alias("status")
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/batch={batch_id}")

    return decided.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def corrected_times(static: Season, spark: SparkSession, root: str) -> DataFrame:
    """``raceLaneInstanceID, time_seconds, submitted, status`` of every cleaned lane, with its correction if there is one.

    Of several corrections of a lane, the one submitted last counts, applied ones first. Sending one again changes nothing.
    """
    lanes = static.cleaned["race_lanes"].select("raceLaneInstanceID", F.col("timeTakenToCompleteRace").alias("own"))
    schema = "raceLaneInstanceID string, time_seconds double, submitted date, status string"
    known = spark.read.schema(schema).parquet(root) if list_children(spark, root) else spark.createDataFrame([], schema)
    order = F.struct(F.col("status") == "applied", "submitted", "time_seconds")
    latest = known.groupBy("raceLaneInstanceID").agg(F.max_by(F.struct("time_seconds", "submitted", "status"), order).alias("fix"))
    time = F.when(F.col("fix.status") == "applied", F.col("fix.time_seconds")).otherwise(F.col("own"))
    return lanes.join(latest, "raceLaneInstanceID", "left").select("raceLaneInstanceID", time.alias("time_seconds"), "fix.submitted", "fix.status")
