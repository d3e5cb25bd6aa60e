"""Jobs about how records meet: recoding vocabularies, and lateness against the live watermark."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions.text import fold_accents, strip_ws
from ..operators import retry
from ..operators.common import materialize
from ..operators.windows import window_index, window_start
from ..sources.tables import read_table
from ..streaming.matching import is_late, with_watermark
from .feeds import records
from .matching import PAIRING

K = S.MATCH_KEY

# Need codes written by the simulator, and the form's code for the same need.
NECESSITY_TO_FORM_CODE = {
    "productos_limpieza": "cleaning_products",
    "comida_bebida": "food_drinks",
    "botas": "boots",
    "palas": "shovels",
    "escobas": "brooms",
    "medicinas": "medicines",
    "transporte": "transport",
    "refugio": "shelter",
}

# Availability slots written by the form, and the simulator's name for them.
SLOT_TO_SIMULATOR = {"manana": "morning", "tarde": "afternoon"}


def _recode(col: Column, mapping: dict) -> Column:
    table = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.coalesce(F.element_at(table, col), col)


def canonical_keys(df: DataFrame) -> DataFrame:
    """Rewrite the match fields into one vocabulary.

    City: white space stripped, lower-cased and accent-folded, so capitalised,
    padded and decomposed spellings meet. Need: simulator codes become the
    form's English codes. Slot: lower-cased, form slots renamed to the
    simulator's. Values outside the dictionaries pass through unchanged.
    """
    return (df.withColumn("city", fold_accents(F.lower(strip_ws(F.col("city")))))
            .withColumn("necessity", _recode(F.lower(strip_ws(F.col("necessity"))), NECESSITY_TO_FORM_CODE))
            .withColumn("disponibility", _recode(F.lower(strip_ws(F.col("disponibility"))), SLOT_TO_SIMULATOR)))


def cross_vocabulary_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay matching with retries after recoding both vocabularies to one.

    Same columns as ``replay_match``; the key columns hold the canonical
    spelling.
    """
    recoded = materialize(canonical_keys(records(spark, base_dir, (*PAIRING, "processed"))))
    return retry.replay_pairs(materialize(retry.replay_outcomes(recoded)))


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored deliveries that came behind the watermark of the live matching job, judged by the same rule."""
    log = read_table(spark, base_dir, "live_deliveries").drop("value")
    return with_watermark(log).where(is_late()).select(
        "delivery_id", "side", "msg_id", "arrival_ts", "received_ts", "watermark",
        window_start(window_index(F.col("arrival_ts"))).alias("window_start"))
