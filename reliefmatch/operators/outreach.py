"""What volunteers can do with the outcomes of a replay: visiting lists, and help across town borders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions.geo import great_circle_km
from ..functions.text import strip_ws
from .common import materialize, numbered
from .windows import DEFAULT_WINDOW_SECONDS, window_start

K = S.MATCH_KEY
GROUP = [*K, "outcome_w"]
VISITS_PER_COPY = 10_000


def dispatch(outcomes: DataFrame, window_seconds: int = DEFAULT_WINDOW_SECONDS,
             visits_per_copy: int = VISITS_PER_COPY) -> DataFrame:
    """One volunteer for every matched affected message, with the visits of a group spread evenly.

    ``outcomes`` are records with their replayed fate. A group is everybody who
    met on one key in one window; messages delivered more than once count once.
    Both sides of a group are numbered, and the volunteers take turns: number
    ``i`` visits the affected ``i``, ``i + v``, ``i + 2v``, ... of a group with
    ``v`` volunteers. Visits per volunteer thus differ by at most one.

    No pairs are built and no group is gathered in one task. A volunteer with
    more than ``visits_per_copy`` visits is copied, so that these visits are
    looked up in several tasks.
    """
    met = materialize(outcomes.where(F.col("outcome") == "matched").select("side", "msg_id", "phone", *GROUP)
                      .dropDuplicates(["side", "msg_id"]), "matched-messages")
    people = materialize(numbered(met, [*GROUP, "side"], ["msg_id"], "number"), "numbered-messages")
    sizes = people.groupBy(*GROUP).agg(F.count_if(F.col("side") == S.AFFECTED).alias("affected"),
                                       F.count_if(F.col("side") == S.VOLUNTEER).alias("volunteers"))
    sized = people.join(sizes, GROUP)
    turn = F.floor(F.col("number") / F.col("volunteers"))  # how many visits the volunteer makes before this one
    visits = sized.where(F.col("side") == S.AFFECTED).select(
        *GROUP, F.col("msg_id").alias("affected_msg_id"), F.col("phone").alias("affected_phone"),
        (F.col("number") % F.col("volunteers")).alias("number"), F.floor(turn / visits_per_copy).alias("copy"))
    last = F.floor((F.col("affected") - 1 - F.col("number")) / F.col("volunteers") / visits_per_copy)
    visitors = sized.where((F.col("side") == S.VOLUNTEER) & (F.col("number") < F.col("affected"))).select(
        *GROUP, F.col("msg_id").alias("volunteer_msg_id"), F.col("phone").alias("volunteer_phone"), "number",
        F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("copy"))
    return visits.join(visitors, [*GROUP, "number", "copy"]).select(
        "affected_msg_id", window_start(F.col("outcome_w"), window_seconds).alias("window_start"), *K, "affected_phone",
        "volunteer_msg_id", "volunteer_phone")


NEED = ["necessity", "disponibility"]
WAIT = ["first_w", "last_w"]


def help_from_neighbours(outcomes: DataFrame, places: DataFrame,
                         window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """For every expired request, the nearest town with expired offers that could have met it.

    A request meets an offer of the same need and availability while both
    wait, that is if their spans of windows overlap. The towns are compared by
    the great-circle distance of their centres; of equally near ones the first
    name in binary order counts. Records of towns without a centre, or with
    the (0, 0) of a failed geocode, take no part. Requests that meet no offer
    have no row.

    Requests and offers are first reduced to counts per need, town and span.
    Two spans overlap exactly if one starts within the other, so two equi-joins
    on the start window find every meeting once, and a hot key costs no more
    than any other: its counts are as few.
    """
    centres = places.where((F.col("latitude") != 0) | (F.col("longitude") != 0)).select(
        F.col("city").alias("town"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    waited = materialize(
        outcomes.where(F.col("outcome") == "expired")
        .select("side", "msg_id", F.lower(strip_ws(F.col("city"))).alias("town"), *NEED,
                F.col("w").alias("first_w"), F.col("outcome_w").alias("last_w"))
        .join(centres, "town"), "expired-records")
    spans = waited.groupBy("side", "town", "lat", "lon", *NEED, *WAIT).agg(F.count(F.lit(1)).alias("n"))
    spans = materialize(spans, "waiting-spans")
    requests = spans.where(F.col("side") == S.AFFECTED).drop("side", "n")
    offers = spans.where(F.col("side") == S.VOLUNTEER).select(
        *NEED, F.col("town").alias("other"), F.col("lat").alias("other_lat"), F.col("lon").alias("other_lon"),
        F.col("first_w").alias("other_first_w"), F.col("last_w").alias("other_last_w"), "n")

    def each_window(first, last):
        return F.explode(F.when(first <= last, F.sequence(first, last)))

    offer_starts = requests.withColumn("at", each_window(F.col("first_w"), F.col("last_w"))).join(
        offers.withColumn("at", F.col("other_first_w")), [*NEED, "at"])
    request_starts = requests.withColumn("at", F.col("first_w")).join(
        offers.withColumn("at", each_window(F.col("other_first_w") + 1, F.col("other_last_w"))), [*NEED, "at"])
    span = ["town", *NEED, *WAIT]
    distance = great_circle_km(F.col("lat"), F.col("lon"), F.col("other_lat"), F.col("other_lon"))
    met = offer_starts.unionByName(request_starts).groupBy(*span, "other").agg(
        F.first(distance).alias("distance_km"), F.sum("n").alias("offers"))
    nearest = met.groupBy(*span).agg(F.min(F.struct("distance_km", "other", "offers")).alias("nearest"))
    return waited.where(F.col("side") == S.AFFECTED).join(nearest, span).select(
        "msg_id", window_start(F.col("last_w"), window_seconds).alias("expired_window_start"), "town",
        F.col("nearest.other").alias("nearest_town"), "nearest.distance_km", "nearest.offers")
