"""Form submissions: validation, normalisation into help messages, and routing.

All rules are column expressions; the label dictionaries are eight-entry
literal maps evaluated in the JVM, so intake is a single map-side projection
with no join and no shuffle, in batch and in streams alike.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions.text import strip_ws

# Role labels of the form, and the feed each role publishes to.
ROLE_TOPICS = {"Afectado": S.AFFECTED, "Voluntario": S.VOLUNTEER}

# Category labels of the form and their message codes.
CATEGORY_CODES = {
    "Suministros": "supplies",
    "Botas": "boots",
    "Limpieza": "cleaning",
    "Medicinas": "medicines",
    "Transporte": "transport",
    "Refugio": "shelter",
}

# Necessity labels of the form, the category each belongs to, and their codes.
NECESSITY_LABELS = {
    ("Suministros", "Productos de limpieza"): "cleaning_products",
    ("Suministros", "Comida y bebida"): "food_drinks",
    ("Botas", "Botas"): "boots",
    ("Limpieza", "Palas"): "shovels",
    ("Limpieza", "Escobas"): "brooms",
    ("Medicinas", "Medicinas"): "medicines",
    ("Transporte", "Transporte"): "transport",
    ("Refugio", "Refugio"): "shelter",
}

# Availability slots of the form, after lower-casing.
SLOTS = ("manana", "tarde")

# The phone prefix the form pre-fills; submitting it untouched is refused.
DEFAULT_PHONE = "+34 "

REJECT_REASONS = ("blank_name", "blank_phone", "default_phone", "bad_role", "bad_label", "bad_slot")


def _lookup(mapping: dict, key: Column) -> Column:
    return F.element_at(F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())]), key)


def _pair_key(category: Column, necessity: Column) -> Column:
    # Labels never contain a line feed, so it separates the pair unambiguously.
    return F.concat_ws("\n", category, necessity)


_NECESSITY_BY_PAIR = {f"{c}\n{n}": code for (c, n), code in NECESSITY_LABELS.items()}


def reject_reason() -> Column:
    """The first rule a submission breaks, or null when it is accepted."""
    name, phone = F.col("name"), F.col("phone")
    pair_known = (F.col("category").isNotNull() & F.col("necessity").isNotNull()
                  & _lookup(_NECESSITY_BY_PAIR, _pair_key(F.col("category"), F.col("necessity"))).isNotNull())
    return (F.when(name.isNull() | (strip_ws(name) == ""), F.lit("blank_name"))
            .when(phone.isNull() | (strip_ws(phone) == ""), F.lit("blank_phone"))
            .when(phone == DEFAULT_PHONE, F.lit("default_phone"))
            .when(~F.coalesce(F.col("user_type").isin(*ROLE_TOPICS), F.lit(False)), F.lit("bad_role"))
            .when(~pair_known, F.lit("bad_label"))
            .when(~F.coalesce(F.lower(F.col("disponibility")).isin(*SLOTS), F.lit(False)), F.lit("bad_slot")))


def validate(registrations: DataFrame) -> DataFrame:
    """``(reg_id, accepted, reason)`` for every submission, plus the input columns."""
    reason = reject_reason()
    return registrations.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


INTAKE_COLUMNS = ("reg_id", "topic", "name", "phone", "category", "necessity", "city",
                  "disponibility", "message", "payload")
MESSAGE_FIELDS = ("name", "phone", "category", "necessity", "city", "disponibility", "message")


def normalise(accepted: DataFrame) -> DataFrame:
    """Accepted submissions as help messages: codes instead of labels, stripped text, a topic and a payload."""
    message = F.col("message")
    out = accepted.select(
        "reg_id",
        _lookup(ROLE_TOPICS, F.col("user_type")).alias("topic"),
        strip_ws(F.col("name")).alias("name"),
        strip_ws(F.col("phone")).alias("phone"),
        _lookup(CATEGORY_CODES, F.col("category")).alias("category"),
        _lookup(_NECESSITY_BY_PAIR, _pair_key(F.col("category"), F.col("necessity"))).alias("necessity"),
        F.col("city"),
        F.lower(F.col("disponibility")).alias("disponibility"),
        F.when(message.isNull() | (message == ""), F.lit(None).cast("string"))
         .otherwise(strip_ws(message)).alias("message"),
        *[c for c in accepted.columns if c == "submitted_ts"])
    payload = F.to_json(F.struct(*[F.col(f) for f in MESSAGE_FIELDS]), {"ignoreNullFields": "false"})
    return out.withColumn("payload", payload)


def intake(registrations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split submissions into normalised messages and rejects ``(reg_id, ..., reason)``."""
    checked = validate(registrations)
    accepted = normalise(checked.where(F.col("accepted")))
    rejected = checked.where(~F.col("accepted")).drop("accepted")
    return accepted, rejected
