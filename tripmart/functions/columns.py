"""Column builders for the derived trip columns and exact money aggregates.

Every builder returns a built-in Spark ``Column`` expression, so it stays inside
whole-stage code generation; none of them runs Python per row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payment type codes and their labels; any other code, NULL included, is 'Unknown'.
PAYMENT_LABELS = {1: "Credit Card", 2: "Cash", 3: "No Charge", 4: "Dispute"}
UNKNOWN_PAYMENT = "Unknown"

# Duration bucket labels, shortest first.
DURATION_BUCKETS = ("0-5 min", "6-15 min", "16-30 min", "31-60 min", "60+ min")
# Closed minute ranges of the first four buckets as the original reports define them.
# Durations between the ranges (5 to 6, 15 to 16, 30 to 31) fall through to '60+ min'.
GAPPED_BUCKET_RANGES = ((0, 5), (6, 15), (16, 30), (31, 60))
# Upper bounds, inclusive, of the first four buckets in the gap-free variant.
CONTIGUOUS_BUCKET_UPPER = (5, 15, 30, 60)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trip_duration(pickup: Column | str, dropoff: Column | str) -> Column:
    """Minutes between pickup and drop-off, each first cut to its whole second."""
    return (F.unix_timestamp(_col(dropoff)) - F.unix_timestamp(_col(pickup))) / 60


def micros(time: Column | str) -> Column:
    """A zone-less time as microseconds, whatever the session's time zone."""
    fraction = F.extract(F.lit("SECOND"), _col(time)) % 1
    return F.unix_timestamp(_col(time)) * 1_000_000 + (fraction * 1_000_000).cast("long")


def pickup_hour(pickup: Column | str) -> Column:
    """Hour of day, 0-23."""
    return F.hour(_col(pickup))


def pickup_day(pickup: Column | str) -> Column:
    """Day of week, Sunday 1 to Saturday 7."""
    return F.dayofweek(_col(pickup))


def pickup_date(pickup: Column | str) -> Column:
    """Calendar date of a zone-less timestamp."""
    return F.to_date(_col(pickup))


def pickup_month(pickup: Column | str) -> Column:
    """Calendar month, 1-12; with the year it names the lake partition."""
    return F.month(_col(pickup))


def pickup_year(pickup: Column | str) -> Column:
    """Calendar year."""
    return F.year(_col(pickup))


def revenue_per_mile(total_amount: Column | str, trip_distance: Column | str) -> Column:
    """Total per mile to 2 places (half away from zero on the shortest decimal form).

    Zero when the distance is not positive; NULL when the total is NULL.
    """
    total, distance = _col(total_amount), _col(trip_distance)
    return F.when(distance > 0, F.round(total / distance, 2)).otherwise(F.lit(0.0))


def payment_label(payment_type: Column | str) -> Column:
    """Label of a payment type code."""
    code = _col(payment_type)
    label = None
    for value, text in PAYMENT_LABELS.items():
        label = F.when(code == value, text) if label is None else label.when(code == value, text)
    return label.otherwise(UNKNOWN_PAYMENT)


def duration_bucket(minutes: Column | str, contiguous: bool = False) -> Column:
    """Duration bucket label of a duration in minutes.

    By default the buckets are the closed ranges 0-5, 6-15, 16-30 and 31-60, so
    fractional durations between them, and NULL, land in '60+ min'. With
    ``contiguous=True`` each bucket runs from the previous bound (exclusive) to its
    own (inclusive), and only durations over 60 or NULL are '60+ min'.
    """
    m = _col(minutes)
    if contiguous:
        conds = [m <= hi for hi in CONTIGUOUS_BUCKET_UPPER]
    else:
        conds = [m.between(lo, hi) for lo, hi in GAPPED_BUCKET_RANGES]
    label = F.when(conds[0], DURATION_BUCKETS[0])
    for cond, text in zip(conds[1:], DURATION_BUCKETS[1:4]):
        label = label.when(cond, text)
    return label.otherwise(DURATION_BUCKETS[4])


def bucket_order(bucket: Column | str, labels: tuple[str, ...]) -> Column:
    """Position of a label in ``labels`` (1-based), for ordering; unknown labels last."""
    pos = F.array_position(F.array(*[F.lit(x) for x in labels]), _col(bucket))
    return F.when(pos > 0, pos).otherwise(F.lit(len(labels) + 1))


def week_start(date: Column | str) -> Column:
    """Monday on or before the date."""
    return F.trunc(_col(date), "week")


def to_money(amount: Column | str) -> Column:
    """A dollar amount as decimal(10,2), rounded half away from zero.

    Values of 1e8 or more in absolute size raise an error under ANSI mode.
    """
    return _col(amount).cast("decimal(10,2)")


def cents(amount: Column | str) -> Column:
    """Whole cents of a decimal(10,2) amount as a long, so sums stay exact and fast."""
    return (_col(amount) * F.lit(Decimal(100))).cast("long")


def _half_away_quotient(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator rounded half away from zero, exactly.

    The floor of (2|n| + d) / 2d is taken by subtracting the remainder and dividing
    an exact multiple in decimal, so the result stays exact past 2**53, where a
    double quotient could land just below a whole number.
    """
    twice = F.abs(numerator) * 2 + denominator
    step = denominator * 2
    multiple = twice - twice % step
    whole = (multiple.cast("decimal(20,0)") / step.cast("decimal(20,0)")).cast("long")
    return F.signum(numerator).cast("long") * whole


def dollars(total_cents: Column) -> Column:
    """A sum in cents as dollars (double)."""
    return total_cents / 100.0


def mean_dollars(total_cents: Column, count: Column) -> Column:
    """Exact mean of values summing to ``total_cents`` over ``count`` values.

    Rounded once, half away from zero, to whole cents and returned in dollars;
    NULL when there are no values.
    """
    return F.when(count > 0, _half_away_quotient(total_cents, count) / 100.0)


def ratio_2dp(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator of two whole-number columns, rounded once, half away
    from zero, to 2 places, in exact long arithmetic; NULL when the denominator is 0."""
    return F.when(denominator > 0, _half_away_quotient(numerator.cast("long") * 100, denominator.cast("long")) / 100.0)


def percent_share(part: Column, whole: Column) -> Column:
    """part * 100 / whole, rounded half away from zero to 2 places; NULL when whole is 0."""
    return F.when(whole > 0, _half_away_quotient(part.cast("long") * 10000, whole.cast("long")) / 100.0)

