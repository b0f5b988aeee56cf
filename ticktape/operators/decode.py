"""Turning raw feed frames into typed ticks and rejected frames.

Decoding is a chain of projections: the frame is parsed once into VARIANT,
then every top-level field is extracted once, then its JSON type is read
once, then values and the rejection reason are derived from those columns.
Keeping the stages apart stops Catalyst from inlining each extraction into
every expression that uses it, which keeps the generated code small enough
to compile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticktape.config import DECIMAL_FIELDS, INTEGER_FIELDS, STRING_FIELDS, TICK_COLUMNS
from ticktape.functions import frames as fx
from ticktape.functions.time import utc_date

#: Begins the message of a load that bad frames are not allowed in.
REFUSED = "refused frame "


def _k(name: str) -> str:
    return f"_k_{name}"


def decode_frames(frames: DataFrame) -> DataFrame:
    """Every input row, its columns kept, plus the 16 tick columns and ``reason``.

    ``reason`` is NULL for a good frame. Tick columns of a rejected frame are
    whatever converted and carry no meaning. Stateless and row-wise: it adds no
    shuffle and runs the same in batch and streaming plans.

    The text is read by streaming JSON parsers: once for the top-level keys,
    which is NULL unless the text is one valid JSON object, once into a struct
    holding each known field as VARIANT, only to learn its JSON type, and once
    into a struct holding each field's text, from which values are cast. Each later stage packs its results into one struct column, so few
    columns flow between stages, each stage compiles to its own method, and a
    struct used more than once is computed once.
    """
    keep = [c for c in frames.columns if c not in TICK_COLUMNS]
    parsed = frames.select(
        *keep,
        F.struct(
            F.when(fx.is_json(F.col("value")), F.json_object_keys(F.col("value"))).alias("keys"),
            F.from_json(F.col("value"), fx.FIELDS_AS_VARIANT, fx.STRICT).alias("fields"),
            F.from_json(F.col("value"), fx.FIELDS_AS_TEXT, fx.STRICT).alias("text"),
        ).alias("_p"),
    )
    p = F.col("_p")
    kinds = parsed.select(
        *keep, "_p",
        F.struct(*[fx.variant_kind(p["fields"][n]).alias(_k(n)) for n in fx.ALLOWED_KEYS]).alias("_q"),
    )
    q = F.col("_q")
    f = p["text"]
    raw = {}
    for n in INTEGER_FIELDS:
        raw[n] = fx.integer_value(f[n], q[_k(n)])
    for n in DECIMAL_FIELDS:
        raw[n] = fx.decimal_double(f[n], q[_k(n)])
    for n in STRING_FIELDS + ["type"]:
        raw[n] = fx.string_value(f[n], q[_k(n)])
    raw["time"] = fx.instant_value(f["time"], q[_k("time")])
    typed = kinds.select(
        *keep,
        F.struct(
            p["keys"].alias("keys"),
            *[q[_k(n)].alias(_k(n)) for n in fx.ALLOWED_KEYS],
            *[raw[n].alias(n) for n in TICK_COLUMNS + ["type"]],
        ).alias("_t"),
    )
    t = F.col("_t")
    values = {n: t[n] for n in TICK_COLUMNS}
    for n in DECIMAL_FIELDS:
        values[n] = fx.finite(t[n])
    rules = fx.rejection_checks(
        t["keys"], {n: t[_k(n)] for n in fx.ALLOWED_KEYS}, t["type"], values,
    )
    # The rules are evaluated into a struct of flags first, so that each is its
    # own small expression and the choice of the first broken rule stays small.
    flagged = typed.select(
        *keep, "_t", F.struct(*[cond.alias(f"_r{i}") for i, (_, cond) in enumerate(rules)]).alias("_r"),
    )
    r = F.col("_r")
    reason = fx.first_broken([(label, r[f"_r{i}"]) for i, (label, _) in enumerate(rules)])
    # Filters on the result (good or rejected) must not be pushed below this
    # point: substituting the stages into them would copy every extraction
    # into the filter and compute it twice. A generator is a boundary that
    # predicate pushdown does not cross, and inlining a one-element array
    # yields exactly one row per frame.
    return flagged.select(*keep, F.inline(F.array(F.struct(*fx.tick_row(values), reason.alias("reason")))))


def good_ticks(decoded: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The tick rows of good frames, with ticker's columns and types."""
    return decoded.where(F.col("reason").isNull()).select(*(extra or []), *TICK_COLUMNS)


def rejected(decoded: DataFrame) -> DataFrame:
    """Rejected frames with their number (when the input has one), text and reason."""
    ids = [c for c in ("frame_no",) if c in decoded.columns]
    return decoded.where(F.col("reason").isNotNull()).select(*ids, "value", "reason")


def by_outcome(decoded: DataFrame, strict: bool = False) -> DataFrame:
    """Decoded frames for one write that serves both the tick table and the quarantine.

    ``accepted`` frames have the tick columns and their trade date, all others
    their text and ``reason``. With ``strict``, the first other one fails the job.
    """
    good = F.col("reason").isNull()
    ids = [c for c in ("frame_no", "landed_file") if c in decoded.columns]
    reason = F.col("reason")
    if strict:
        number = F.col("frame_no").cast("string") if "frame_no" in ids else F.lit("")
        reason = F.when(~good, F.raise_error(F.concat(F.lit(REFUSED), number, F.lit(" ("), reason, F.lit(")"))).cast("string"))
    return decoded.select(
        *ids, *[F.when(good, F.col(c)).alias(c) for c in TICK_COLUMNS], F.when(~good, F.col("value")).alias("value"), reason.alias("reason"),
        good.alias("accepted"), F.when(good, utc_date("time")).alias("trade_date"),
    ).hint("rebalance", "accepted", "trade_date")


def with_trade_date(ticks: DataFrame) -> DataFrame:
    """Adds the UTC trade date, the partition column of stored tick tables."""
    return ticks.withColumn("trade_date", utc_date("time"))


def frame_kinds(frames: DataFrame, with_product: bool = False) -> DataFrame:
    """Adds ``kind``: the message type, or no_type, not_object, not_json.

    With ``with_product`` also adds ``product``: the string ``product_id`` of a
    JSON object frame, else NULL.
    """
    fields = F.from_json(F.col("value"), "type variant, product_id variant", fx.STRICT)
    parsed = frames.select(*frames.columns, F.struct(
        fx.is_json(F.col("value")).alias("valid"), F.json_object_keys(F.col("value")).alias("keys"), fields.alias("f")).alias("_p"))

    def text(name: str) -> Column:
        value = F.col(f"_p.f.{name}")
        return fx.string_value(F.try_variant_get(value, "$", "string"), fx.variant_kind(value))

    product = [F.when(F.col("_p.valid") & F.col("_p.keys").isNotNull(), text("product_id")).alias("product")] if with_product else []
    return parsed.select(*frames.columns, fx.frame_kind(F.col("_p.valid"), F.col("_p.keys"), text("type")).alias("kind"), *product)
