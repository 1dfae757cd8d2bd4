"""Order statistics that stay exact and skew-proof.

``exact_quantile`` finds, per group, the k-th smallest value with
``k = ceil(q * n)`` (``q = 0.5`` gives the lower median) by radix selection
on the value's offset from its group minimum. A first aggregation gives each
group's count, minimum and maximum; the widest offset range fixes how many
bits remain, split into passes of at most 20 bits. Rows are first folded to
distinct values with their counts. Each pass sums these counts per group and
digit, picks the digit that holds rank k from at most 2^20 counts per group,
and keeps only values whose offset starts with the digits chosen so far.
Values spanning a day in milliseconds need two passes; small ranges one. A
salt taken from the value spreads each group over ``_SALTS`` join keys, so a
hot group's values never gather in one task, unlike with ``percentile_disc``.

``previous_in_order`` gives each row the values of the row before it within a
key, like ``lag`` over ``partitionBy(key).orderBy(order)``, but bucketed by the
leading (numeric) order column so a hot key spreads over many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from burstline.config import checkpoint_dir

_MAX_DIGIT_BITS = 20
_SALTS = 16
# The sign bit of a long; flipping it maps signed order to unsigned order.
_SIGN = -(1 << 63)


def exact_quantile(df: DataFrame, keys: list[str], value: str, q: float = 0.5,
                   out: str = "quantile") -> DataFrame:
    """Per group of ``keys``: the k-th smallest non-NULL ``value`` (a long), ``k = ceil(q * n)``.

    Groups without values are absent. Returns ``keys + [out]``. Digits are taken from each value's
    offset above its group minimum; when some group spans more than a long can hold, from the
    sign-flipped value instead (unsigned order), below the high bits its bounds share.
    """
    checkpoint_dir(df.sparkSession)
    sign = F.lit(_SIGN).cast("long")
    # Every pass reads these narrow rows; a checkpoint keeps the upstream plan from running again.
    rows = df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).cast("long").alias("_v")) \
        .agg(F.count(F.lit(1)).alias("_rows")).withColumn("_salt", F.pmod(F.hash("_v"), F.lit(_SALTS))) \
        .checkpoint(eager=True)
    groups = rows.groupBy(*keys).agg(F.sum("_rows").alias("_n"), F.min("_v").alias("_lo"),
                                     F.max("_v").alias("_hi"))
    # Exact range of the widest group (decimal, so it cannot overflow): one number.
    span = F.col("_hi").cast("decimal(20,0)") - F.col("_lo").cast("decimal(20,0)")
    widest = groups.agg(F.max(span)).first()[0]
    if widest is None:
        return groups.select(*keys, F.lit(None).cast("long").alias(out)).where(F.lit(False))
    if widest < (1 << 63):
        # Offsets above the group minimum fit a long: resolve only the bits the widest range needs.
        bits = max(1, int(widest).bit_length())
        key = F.col("_v") - F.col("_lo")
        start = F.lit(0).cast("long")

        def finish(prefix):
            return F.col("_lo") + prefix
    else:
        # Sign-flipped values order as unsigned; a group's values share the high bits of its bounds.
        ulo, uhi = F.col("_lo").bitwiseXOR(sign), F.col("_hi").bitwiseXOR(sign)
        bits = max(1, int(groups.agg(F.max(F.length(F.bin(ulo.bitwiseXOR(uhi))))).first()[0]))
        key = F.col("_v").bitwiseXOR(sign)
        start = F.lit(0).cast("long") if bits >= 64 else F.shiftrightunsigned(ulo, bits)

        def finish(prefix):
            return prefix.bitwiseXOR(sign)
    passes = math.ceil(bits / _MAX_DIGIT_BITS)
    digit_bits = math.ceil(bits / passes)
    target = groups.select(*keys, "_lo",
                           F.greatest(F.ceil(F.col("_n") * F.lit(float(q))), F.lit(1)).cast("long").alias("_k"),
                           start.alias("_prefix"))
    for level in range(passes):
        remaining = bits - digit_bits * level
        width = min(digit_bits, remaining)
        shift = remaining - width
        salted = target.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
        kept = rows.join(salted, [*keys, "_salt"]).withColumn("_key", key)
        if level > 0:
            kept = kept.where(F.shiftrightunsigned(F.col("_key"), remaining) == F.col("_prefix"))
        digit = F.shiftrightunsigned(F.col("_key"), shift).bitwiseAND(F.lit((1 << width) - 1))
        hist = kept.groupBy(*keys, "_lo", "_k", "_prefix", digit.alias("_d")).agg(F.sum("_rows").alias("_c"))
        w = Window.partitionBy(*keys).orderBy("_d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        hist = hist.withColumn("_cum", F.sum("_c").over(w))
        chosen = hist.where((F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_c") < F.col("_k")))
        target = chosen.select(
            *keys, "_lo",
            (F.col("_k") - (F.col("_cum") - F.col("_c"))).alias("_k"),
            F.shiftleft(F.col("_prefix"), width).bitwiseOR(F.col("_d")).alias("_prefix"))
    return target.select(*keys, finish(F.col("_prefix")).alias(out))


def previous_in_order(df: DataFrame, keys: list[str], order: list[str], columns: list[str],
                      bucket_width: int = 60_000, prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<c>`` for each of ``columns``: the value on the previous row of the key.

    ``order[0]`` must be numeric; rows are bucketed on it. Within a bucket a
    window gives the previous row; the first row of a bucket takes the last
    row of the key's previous non-empty bucket from a per-bucket summary.
    NULL on a key's first row.
    """
    lead = order[0]
    rows = df.withColumn("_b", F.floor(F.col(lead) / F.lit(int(bucket_width))).cast("long"))
    w = Window.partitionBy(*keys, "_b").orderBy(*order)
    for c in columns:
        rows = rows.withColumn(f"_lag_{c}", F.lag(c).over(w))
    rows = rows.withColumn("_is_first", F.row_number().over(w) == 1)
    if set(columns) == {lead}:
        # The last row's leading order value is the bucket's maximum: a hash aggregate suffices.
        last = rows.groupBy(*keys, "_b").agg(F.struct(F.max(lead).alias(lead)).alias("_last"))
    else:
        last = rows.groupBy(*keys, "_b").agg(
            F.max_by(F.struct(*[F.col(c) for c in columns]), F.struct(*[F.col(c) for c in order])).alias("_last"))
    by_key = Window.partitionBy(*keys).orderBy("_b")
    carry = last.select(*keys, "_b", F.lag("_last").over(by_key).alias("_carry"))
    joined = rows.join(carry, keys + ["_b"])
    out = joined
    for c in columns:
        out = out.withColumn(prefix + c, F.when(F.col("_is_first"), F.col(f"_carry.{c}"))
                             .otherwise(F.col(f"_lag_{c}")))
    return out.drop("_b", "_is_first", "_carry", *[f"_lag_{c}" for c in columns])
