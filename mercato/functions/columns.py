"""Column expressions shared by the model, the reports and the measures.

All of them are built-in Spark expressions, so they run inside the JVM and
take part in whole-stage code generation (apart from the higher-order
``transform`` used for title case, which is still JVM-side).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mercato.sources.schemas import DELIVERED

MICROS_PER_DAY = 86_400_000_000.0


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c: str | Column) -> Column:
    """Upper-case each letter that starts the text or follows a non-letter, lower-case the rest.

    Spark's ``initcap`` only starts a word after a space; here a digit, hyphen or
    apostrophe also starts one ("games_consoles_2" style labels, "o'neil" -> "O'Neil").
    The text is split into runs of letters and runs of non-letters; each run keeps
    its first character upper-cased and the rest lower-cased (a no-op on non-letters).
    """
    runs = F.regexp_extract_all(col(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))
    )
    return F.when(col(c).isNotNull(), F.array_join(cased, ""))


def strip_whitespace(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind (not only spaces, unlike ``trim``)."""
    return F.regexp_replace(col(c), r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def display_category(english: str | Column, source: str | Column) -> Column:
    """Display label of a product category.

    The English name, else the source name, else ``Unknown``; underscores become
    spaces, surrounding white space goes, and the words are title-cased.
    """
    label = F.coalesce(col(english), col(source), F.lit("Unknown"))
    return title_case(strip_whitespace(F.replace(label, F.lit("_"), F.lit(" "))))


def is_delivered(status: str | Column = "order_status") -> Column:
    return col(status) == F.lit(DELIVERED)


def delivery_micros(
    purchase: str | Column = "order_purchase_timestamp",
    delivered: str | Column = "order_delivered_customer_date",
) -> Column:
    """Exact elapsed microseconds from purchase to delivery (NULL if either is NULL).

    The times carry no zone. Subtracting them gives an interval without reading them in the session's zone.
    """
    elapsed = col(delivered) - col(purchase)
    days, hours, minutes, seconds = (F.extract(F.lit(part), elapsed) for part in ("DAY", "HOUR", "MINUTE", "SECOND"))
    whole_minutes = (days.cast("bigint") * 24 + hours) * 60 + minutes
    return whole_minutes * 60_000_000 + (seconds * 1_000_000).cast("bigint")


def delivery_days(
    purchase: str | Column = "order_purchase_timestamp",
    delivered: str | Column = "order_delivered_customer_date",
) -> Column:
    """Fractional days from purchase to delivery, unclamped, for every status."""
    return delivery_micros(purchase, delivered).cast("double") / F.lit(MICROS_PER_DAY)


def delivery_late(
    status: str | Column = "order_status",
    delivered: str | Column = "order_delivered_customer_date",
    estimate: str | Column = "order_estimated_delivery_date",
) -> Column:
    """Three-state late flag.

    NULL unless the order is delivered and has a delivery time; then true when the
    delivery is strictly later than the estimate, and false when there is no estimate.
    """
    return F.when(
        is_delivered(status) & col(delivered).isNotNull(),
        F.coalesce(col(delivered) > col(estimate), F.lit(False)),
    )


def year_month(ts: str | Column) -> Column:
    """'YYYY-MM' of a timestamp or date, NULL for NULL."""
    return F.date_format(col(ts), "yyyy-MM")


def timestamp_text(ts: str | Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS', plus '.ffffff' only when the fraction of a second is non-zero."""
    text = col(ts).cast("string")  # a fraction without its trailing zeros, and none if it is zero
    fraction = F.when(F.length(text) > 19, F.concat(F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0")))
    return F.concat(F.substring(text, 1, 19), F.coalesce(fraction, F.lit("")))


def mean_days_from_micros(total_micros: Column, count: Column) -> Column:
    """Mean duration in days from an exact integer sum of microseconds and a count.

    Summing integers keeps the mean independent of partitioning; it is divided once.
    """
    return F.try_divide(total_micros.cast("double"), count.cast("double")) / F.lit(MICROS_PER_DAY)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def money_ratio(numerator: Column, denominator: Column, places: int | None = None) -> Column:
    """Decimal money divided by a count, optionally rounded half-up, returned as double."""
    ratio = F.try_divide(numerator, denominator.cast("decimal(20,0)"))
    if places is not None:
        ratio = F.round(ratio, places)
    return ratio.cast("double")


def digest(*names: str) -> Column:
    """128 bits that stand for a row's values. Hashes pass over NULLs, so these are told apart by flags."""
    values = [F.col(n) for n in names]
    missing = [v.isNull() for v in values]
    return F.struct(F.xxhash64(*values, *missing), F.xxhash64(F.lit(1), *missing, *values))
