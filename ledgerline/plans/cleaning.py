"""Cleaning of the raw customer and order extracts.

Raw extracts arrive as text. Cleaning maps missing-value tokens to null, trims
text the way Python does, reads mixed-format dates, normalizes statuses,
parses amounts into decimals, keeps the latest record per customer and fills
missing amounts with exact medians (per product, then over everything).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerline.functions.amounts import AMOUNT_TYPE, parse_amount
from ledgerline.functions.dates import (ORDER_DATE_FORMATS, SIGNUP_DATE_FORMATS, in_date_range,
                                        parse_mixed_date, read_date_formats, year_month)
from ledgerline.functions.status import normalize_status
from ledgerline.functions.text import (MISSING_TOKENS, blank_to_null, fill_unknown,
                                       is_valid_email, missing_to_null, quoted, strip_unicode)
from ledgerline.operators.dedup import latest_per_key
from ledgerline.operators.median import (DEFAULT_ACCURACY, approx_group_median, median_of_counts,
                                         value_counts)

CUSTOMER_REQUIRED = ("customer_id", "name", "email", "region", "signup_date")
ORDER_REQUIRED = ("order_id", "customer_id", "product", "amount", "order_date", "status")
#: Column holding the record's position in its extract; the dedup tie-break.
SEQ = "line_no"

CUSTOMER_FIELD_COLUMNS = ["line_no", "customer_id", "name", "email", "region", "signup_date",
                          "is_valid_email"]
CLEAN_CUSTOMER_COLUMNS = ["customer_id", "name", "email", "region", "signup_date",
                          "is_valid_email", "line_no", "loaded_at"]
ORDER_FIELD_COLUMNS = ["line_no", "order_id", "customer_id", "product", "amount", "order_date",
                       "status", "order_year_month"]
CLEAN_ORDER_COLUMNS = ["order_id", "customer_id", "product", "amount", "order_date", "status",
                       "order_year_month", "line_no", "loaded_at"]


def require_columns(df: DataFrame, required: tuple[str, ...], table: str) -> None:
    """Fail early, naming the table and the absent columns."""
    absent = [c for c in required if c not in df.columns]
    if absent:
        raise ValueError(f"{table} lacks required column(s): {', '.join(absent)}; "
                         f"found {', '.join(df.columns)}")


def with_missing_as_null(df: DataFrame, tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """Every text column with missing-value tokens replaced by null; nothing else changes."""
    text_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    return df.withColumns({c: missing_to_null(F.col(quoted(c)), tokens) for c in df.columns if c in text_cols})


def with_sequence(df: DataFrame, seq: str = SEQ) -> DataFrame:
    """Ensure a record-order column exists.

    Extracts carry ``line_no``. For a source without one, the scan order is
    captured before any shuffle with ``monotonically_increasing_id`` (increasing
    within a file split and across splits in file order).
    """
    if seq in df.columns:
        return df
    return df.withColumn(seq, F.monotonically_increasing_id())


def _staged_text(df: DataFrame, cols: list[str]) -> DataFrame:
    """Add ``_t_<col>``: the trimmed text of each column, computed once per row.

    Later expressions read these columns instead of re-running the trim regex
    in every branch; Catalyst keeps the stage because the regex is not cheap to
    duplicate.
    """
    return df.withColumns({f"_t_{c}": strip_unicode(F.col(c)) for c in cols})


def _with_date(df: DataFrame, src: str, dst: str, formats: tuple[str, ...]) -> DataFrame:
    """Parse ``src`` (already trimmed) into ``dst`` once, then apply the range check."""
    return (df.withColumn("_d", read_date_formats(src, formats, trimmed=True))
              .withColumn(dst, in_date_range("_d")).drop("_d"))


def _extras(df: DataFrame, known: list[str]) -> list[str]:
    return [quoted(c) for c in df.columns if c not in known]


def _present(df: DataFrame, cols: list[str]) -> list[str]:
    """``cols`` in order, skipping optional ones (such as loaded_at) the input lacks."""
    return [c for c in cols if c in df.columns]


# ----------------------------------------------------------------------------- customers

def customer_fields(raw: DataFrame, tokens: tuple[str, ...] = MISSING_TOKENS,
                    formats: tuple[str, ...] = SIGNUP_DATE_FORMATS,
                    unknown: str = "Unknown") -> DataFrame:
    """Per raw customer record: the cleaned fields, no row removed.

    name trimmed; email trimmed and lower-cased with a validity flag; region
    trimmed with null or empty as ``unknown``; signup date read from the
    accepted spellings. Ids are kept raw (missing as null).
    """
    require_columns(raw, CUSTOMER_REQUIRED, "customer extract")
    text = ["name", "email", "region", "signup_date"]
    df = _staged_text(with_missing_as_null(with_sequence(raw), tokens), text)
    df = df.withColumns({
        "name": blank_to_null("_t_name"),
        "email": blank_to_null(F.lower(F.col("_t_email"))),
        "region": fill_unknown(blank_to_null("_t_region"), unknown),
    }).withColumn("is_valid_email", is_valid_email("email"))
    df = _with_date(df, "_t_signup_date", "signup_date", formats)
    return df.drop(*[f"_t_{c}" for c in text])


def customer_field_normalization(raw: DataFrame) -> DataFrame:
    """Cleaned fields of every raw customer record, keyed by line_no."""
    fields = customer_fields(raw)
    return fields.select(*_present(fields, CUSTOMER_FIELD_COLUMNS))


def _latest_signup_first(date_col: Column) -> list[Column]:
    """Winner order: latest signup first, an unreadable date last, then the later record."""
    return [date_col.desc_nulls_last(), F.col(SEQ).desc()]


def dedup_latest_customers(raw: DataFrame, tokens: tuple[str, ...] = MISSING_TOKENS,
                           formats: tuple[str, ...] = SIGNUP_DATE_FORMATS) -> DataFrame:
    """One whole raw record per customer_id (null ids form one group).

    The winner has the latest readable signup date, then the largest line_no.
    Fields are never merged across records.
    """
    require_columns(raw, CUSTOMER_REQUIRED, "customer extract")
    df = with_missing_as_null(with_sequence(raw), tokens)
    ranked = df.withColumn("_signup", parse_mixed_date("signup_date", formats))
    return latest_per_key(ranked, "customer_id", _latest_signup_first(F.col("_signup"))).drop("_signup")


def clean_customers(raw: DataFrame, tokens: tuple[str, ...] = MISSING_TOKENS,
                    formats: tuple[str, ...] = SIGNUP_DATE_FORMATS) -> DataFrame:
    """The clean customer table: cleaned fields, one latest record per customer_id."""
    fields = customer_fields(raw, tokens, formats)
    kept = latest_per_key(fields, "customer_id", _latest_signup_first(F.col("signup_date")))
    return kept.select(*_present(kept, CLEAN_CUSTOMER_COLUMNS),
                       *_extras(kept, CLEAN_CUSTOMER_COLUMNS))


# ----------------------------------------------------------------------------- orders

def unrecoverable(df: DataFrame) -> Column:
    """A line with neither an order id nor a customer id cannot be attributed."""
    return F.col("order_id").isNull() & F.col("customer_id").isNull()


def drop_unrecoverable_orders(raw: DataFrame, tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """Raw lines (missing as null, otherwise untouched) that have at least one id."""
    require_columns(raw, ORDER_REQUIRED, "order extract")
    df = with_missing_as_null(with_sequence(raw), tokens)
    return df.where(~unrecoverable(df))


def _amount_text(df: DataFrame) -> Column:
    """Amount as text, so numeric sources go through the same strict reading."""
    if isinstance(df.schema["amount"].dataType, StringType):
        return F.col("amount")
    return F.col("amount").cast("string")


def order_fields(raw: DataFrame, tokens: tuple[str, ...] = MISSING_TOKENS,
                 formats: tuple[str, ...] = ORDER_DATE_FORMATS) -> DataFrame:
    """Recoverable order lines with parsed fields, before any amount fill."""
    df = drop_unrecoverable_orders(raw, tokens)
    df = df.withColumn("amount", _amount_text(df))
    text = ["product", "amount", "order_date", "status"]
    df = _staged_text(df, text)
    df = df.withColumns({
        "product": blank_to_null("_t_product"),
        "amount": parse_amount("_t_amount", trimmed=True),
        "status": normalize_status("_t_status", trimmed=True),
    })
    df = _with_date(df, "_t_order_date", "order_date", formats)
    return (df.withColumn("order_year_month", year_month("order_date"))
              .drop(*[f"_t_{c}" for c in text]))


def order_field_normalization(raw: DataFrame) -> DataFrame:
    fields = order_fields(raw)
    return fields.select(*_present(fields, ORDER_FIELD_COLUMNS))


def amount_counts(fields: DataFrame) -> DataFrame:
    """Order lines per product and amount, null ones included: all that both medians need."""
    return value_counts(fields, ["product"], "amount")


def product_medians_of(counts: DataFrame) -> DataFrame:
    """:func:`product_median_amounts` from :func:`amount_counts`, which may be those of several tables."""
    return median_of_counts(counts, ["product"], "amount", "median_amount", AMOUNT_TYPE)


def global_median_of(counts: DataFrame, product_medians: DataFrame) -> DataFrame:
    """:func:`global_median_amount` from :func:`amount_counts`: a product's missing amounts count as its median."""
    missing = counts.where(F.col("amount").isNull() & F.col("product").isNotNull())
    filled = missing.join(product_medians, "product").select(F.col("median_amount").alias("amount"), "rows")
    median = median_of_counts(counts.select("amount", "rows").unionByName(filled), [], "amount", "median_amount", AMOUNT_TYPE)
    return counts.sparkSession.range(1).select(median.scalar().alias("median_amount"))


def product_median_amounts(fields: DataFrame) -> DataFrame:
    """Exact median amount per non-null product, over all statuses."""
    return product_medians_of(amount_counts(fields))


def approx_product_median_amounts(fields: DataFrame, accuracy: int = DEFAULT_ACCURACY
                                  ) -> DataFrame:
    """Approximate median amount per product (opt-in cheaper fill)."""
    return approx_group_median(fields, ["product"], "amount", "approx_median", accuracy)


def _fill_by_product(fields: DataFrame, medians: DataFrame) -> DataFrame:
    """Null amounts take their product's median; a null product has no median.

    The medians table has one row per product; adaptive execution broadcasts it
    when its measured size is small and otherwise shuffle-joins it, splitting
    the busiest product's partition.
    """
    m = medians.select(F.col("product").alias("_mp"), F.col(medians.columns[-1]).alias("_pm"))
    return (fields.join(m, fields["product"] == m["_mp"], "left")
                  .drop("_mp")
                  .withColumn("_filled", F.coalesce(F.col("amount"), F.col("_pm"))))


def global_median_amount(fields: DataFrame) -> DataFrame:
    """One row: exact median of all amounts after the product fill (null if none)."""
    counts = amount_counts(fields)
    return global_median_of(counts, product_medians_of(counts))


def approx_global_median_amount(fields: DataFrame, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """One row: approximate median of all amounts after the exact product fill."""
    filled = _fill_by_product(fields, product_median_amounts(fields))
    return filled.agg(F.percentile_approx("_filled", 0.5, accuracy).alias("approx_median"))


def impute_amounts(fields: DataFrame, product_medians: DataFrame | None = None,
                   global_median: DataFrame | None = None) -> DataFrame:
    """Recoverable lines with the final amount and the rule that supplied it.

    ``amount_source`` is 'given', 'product_median', 'global_median' or 'none'.
    The global median enters as a scalar subquery: computed once, then used as
    a constant by every task (no join). Precomputed (stored) medians can be
    passed in; otherwise both are derived from ``fields``.
    """
    pm = product_medians if product_medians is not None else product_median_amounts(fields)
    filled = _fill_by_product(fields, pm)
    gm = global_median if global_median is not None else global_median_of(amount_counts(fields), pm)
    global_value = gm.select("median_amount").scalar()
    source = (F.when(F.col("amount").isNotNull(), F.lit("given"))
               .when(F.col("_pm").isNotNull(), F.lit("product_median"))
               .when(global_value.isNotNull(), F.lit("global_median"))
               .otherwise(F.lit("none")))
    return (filled.withColumn("amount_source", source)
                  .withColumn("amount", F.coalesce(F.col("_filled"), global_value))
                  .drop("_pm", "_filled"))


def with_any_amount(fields: DataFrame) -> DataFrame:
    """Clean order lines for jobs that only ask which values are null.

    After the median fills an amount is null only if no line has one, so any
    amount of the table stands in for the medians and none is computed.
    """
    stand_in = fields.agg(F.max("amount")).scalar()
    filled = fields.withColumn("amount", F.coalesce("amount", stand_in))
    return filled.select(*_present(filled, CLEAN_ORDER_COLUMNS), *_extras(filled, CLEAN_ORDER_COLUMNS))


def clean_order_lines(fields: DataFrame, product_medians: DataFrame | None = None,
                      global_median: DataFrame | None = None) -> DataFrame:
    """The clean order table from parsed lines (see :func:`order_fields`).

    Medians read the lines several times, so callers with large inputs should
    pass stored lines and stored medians (see ``plans.batch``) rather than a
    lazily parsed extract.
    """
    imputed = impute_amounts(fields, product_medians, global_median)
    return imputed.select(*_present(imputed, CLEAN_ORDER_COLUMNS),
                          *_extras(imputed, CLEAN_ORDER_COLUMNS + ["amount_source"]))


def clean_orders(raw: DataFrame, tokens: tuple[str, ...] = MISSING_TOKENS,
                 formats: tuple[str, ...] = ORDER_DATE_FORMATS) -> DataFrame:
    """The clean order table: one row per recoverable line, amounts filled by medians.

    Orders are not deduplicated: a re-sent line is a separate line.
    """
    return clean_order_lines(order_fields(raw, tokens, formats))
