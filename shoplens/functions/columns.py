"""Column expressions shared by the batch and streaming jobs.

Every helper returns a built-in Spark ``Column``: nothing here runs Python per
row, so the expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIS_PER_DAY = 86_400_000
MILLIS_PER_MINUTE = 60_000

# Label of the remainder entry in a city share remark ("other").
OTHER_LABEL = "其他"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def id_tokens(c: Column | str) -> Column:
    """Split a comma list into its tokens, kept exactly as text.

    Empty tokens (from ``,,`` or a trailing comma, or an empty string) are
    dropped; a repeated token stays repeated. A null list stays null.
    """
    return F.array_remove(F.split(_col(c), ",", -1), "")


def trimmed_tokens(c: Column | str) -> Column:
    """Comma list tokens with surrounding blanks removed and empty ones dropped."""
    return F.filter(F.transform(F.split(F.coalesce(_col(c), F.lit("")), ",", -1), lambda t: F.trim(t)), lambda t: t != "")


def is_click(click_category_id: Column | str = "click_category_id") -> Column:
    """An action is a click when its clicked category is neither null nor -1."""
    c = _col(click_category_id)
    return c.isNotNull() & (c != -1)


def action_kind(
    click_category_id: Column | str = "click_category_id",
    order_category_ids: Column | str = "order_category_ids",
    pay_category_ids: Column | str = "pay_category_ids",
) -> Column:
    """The single kind of an action: click, else order, else pay, else none.

    An empty order or payment list still makes the action an order or payment.
    """
    return (
        F.when(is_click(click_category_id), F.lit("click"))
        .when(_col(order_category_ids).isNotNull(), F.lit("order"))
        .when(_col(pay_category_ids).isNotNull(), F.lit("pay"))
        .otherwise(F.lit("none"))
    )


def action_category_ids(kind: Column | str = "kind") -> Column:
    """The category ids an action counts for, as text, given its kind.

    A click counts once for its clicked category written as decimal text; an
    order or payment once per token of its category list.
    """
    k = _col(kind)
    return (
        F.when(k == "click", F.array(F.col("click_category_id").cast("string")))
        .when(k == "order", id_tokens("order_category_ids"))
        .when(k == "pay", id_tokens("pay_category_ids"))
    )


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double; null when the denominator is 0."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def format_percent(r: Column | str) -> Column:
    """A ratio as percent text with two decimals, rounded half to even: 1/32 -> ``3.12%``."""
    return F.call_function("format_number", _col(r), F.lit("0.00%"))


def wall_clock(text: Column | str) -> Column:
    """A time as text read as a wall-clock time; null where it isn't one."""
    return _col(text).try_cast("timestamp_ntz")


def wall_micros(time: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 on the clock of a wall-clock time, whatever the session's time zone."""
    t = _col(time)
    seconds = F.unix_date(t.cast("date")).cast("bigint") * 86_400 + F.hour(t) * 3_600 + F.minute(t) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("bigint")


def number_tokens(c: Column | str) -> Column:
    """The different ids in a comma list as numbers; blanks around them and tokens that aren't decimal digits are ignored."""
    tokens = F.transform(F.split(_col(c), ",", -1), lambda t: F.when(F.trim(t).rlike("^[0-9]+$"), F.trim(t)).try_cast("bigint"))
    return F.array_distinct(F.filter(tokens, lambda t: t.isNotNull()))


def epoch_millis_day(ms: Column | str) -> Column:
    """UTC calendar day of an epoch-milliseconds value, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(_col(ms) / F.lit(MILLIS_PER_DAY)).cast("int"))


def floor_multiple(x: Column | str, step: int) -> Column:
    """Largest multiple of ``step`` that is <= x, in exact integer arithmetic."""
    v = _col(x)
    return v - F.pmod(v, F.lit(step))


def ceil_div(x: Column | str, step: int) -> Column:
    """ceil(x / step) for a bigint x, in exact integer arithmetic."""
    v = _col(x)
    return F.when(F.pmod(v, F.lit(step)) == 0, v / step).otherwise(floor_multiple(v, step) / step + 1).cast("bigint")


def minute_start(ts: Column | str) -> Column:
    """A timestamp truncated to its UTC minute."""
    ms = F.unix_millis(_col(ts))
    return F.timestamp_millis(floor_multiple(ms, MILLIS_PER_MINUTE))


def minute_label(ts: Column | str) -> Column:
    """``HH:mm`` of a timestamp in UTC, 24-hour clock."""
    minutes = F.floor(F.unix_millis(_col(ts)) / F.lit(MILLIS_PER_MINUTE))
    return F.format_string("%02d:%02d", F.pmod(F.floor(minutes / 60), F.lit(24)), F.pmod(minutes, F.lit(60)))


def composite_key(*parts: Column | str, sep: str = ":") -> Column:
    """Join key parts into one label such as ``day:area:city:ad`` or ``1->2``."""
    return F.concat_ws(sep, *[_col(p).cast("string") for p in parts])


def split_key(key: Column | str, index: int, sep: str = ":", cast: str | None = None) -> Column:
    """Part ``index`` (1-based) of a composite label, optionally cast with ``try_cast``."""
    part = F.split_part(_col(key), F.lit(sep), F.lit(index))
    return part.try_cast(cast) if cast else part


def merge_count_maps(a: Column | str, b: Column | str) -> Column:
    """Add two ``map<string, bigint>`` count maps key by key."""
    return F.map_zip_with(_col(a), _col(b), lambda _k, x, y: F.coalesce(x, F.lit(0)) + F.coalesce(y, F.lit(0)))


def pairs_to_json(pairs: Column | str, label_field: str, count_field: str) -> Column:
    """Render an ordered array of (label, count) structs as ``[{"label":count},...]``."""
    return F.to_json(F.transform(_col(pairs), lambda p: F.create_map(p[label_field], p[count_field])))
