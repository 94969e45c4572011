"""The five source cleaners.

Each cleaner is a :class:`~retailstar.operators.rules.CleaningSpec`; the
public functions tag a raw all-text frame and return its clean rows. The
reject log of all sources is the union of the tagged frames' rejects.

Raw frames hold the source columns as text plus an order column (``rec_no``
for landed tables, ``ord`` for freshly scanned files): "first" always means
the smallest order value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.functions.parse import (
    parse_bool_locale,
    parse_bool_truthy,
    parse_decimal,
    parse_integer,
    parse_number,
    parse_timestamp,
    parse_timestamp_mixed,
)
from retailstar.functions.text import normalize_email, normalize_phone, strip_text
from retailstar.operators.rules import CleaningSpec, Dedup, Rule, clean_records, rejected_rows, tag_records

SOURCES = ("customers", "orders", "products", "payments", "events")

RAW_COLUMNS = {
    "customers": ("customer_id", "full_name", "email", "phone", "city", "created_at"),
    "orders": ("order_id", "customer_id", "product_id", "quantity", "unit_price", "currency",
               "status", "order_timestamp"),
    "products": ("product_id", "product_name", "category", "price", "currency", "is_active"),
    "payments": ("payment_id", "order_id", "amount", "currency", "payment_method",
                 "payment_timestamp"),
    "events": ("event_id", "customer_id", "product_id", "event_type", "event_timestamp"),
}

ID_COLUMNS = {
    "customers": "customer_id",
    "orders": "order_id",
    "products": "product_id",
    "payments": "payment_id",
    "events": "event_id",
}

# Human-readable reasons written to the reject log, in the log's language.
REASON_MISSING_CUSTOMER = "пустой customer_id"
REASON_DUPLICATE_EMAIL = "дубль email: "
REASON_INVALID_DATE = "невалидная дата"
REASON_BAD_QUANTITY = "некорректное количество: "
REASON_BAD_PRICE = "некорректная цена: "
REASON_DUPLICATE_PRODUCT = "дубль product_id"
REASON_BAD_AMOUNT = "некорректная сумма (error_amount)"
REASON_NON_POSITIVE_AMOUNT = "сумма <= 0: "
REASON_INVALID_TIMESTAMP = "невалидный timestamp"

# Declared single formats of the date columns other than the order time.
CUSTOMER_DATE_FORMAT = "yyyy-MM-dd"
PAYMENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _text(prefix: str, value) -> F.Column:
    # A missing value prints as "nan", the way the log has always shown it.
    return F.concat(F.lit(prefix), F.coalesce(value, F.lit("nan")))


def _timestamp(c, fmt: str | None):
    # A declared format parses exactly; None parses each value by the mixed list.
    return parse_timestamp(c, fmt) if fmt else parse_timestamp_mixed(c)


def _key(column: str):
    # Ids that differ only in spelling (12 and 12.0) are one id; other text stands for itself.
    return F.coalesce(parse_integer(F.col(column)).cast("string"), F.col(column))


def customers_spec(nulls_equal: bool = True, date_format: str | None = CUSTOMER_DATE_FORMAT) -> CleaningSpec:
    """Customers: normalise text, require an id, keep the first per email."""
    c = F.col
    return CleaningSpec(
        source="customers",
        id_column="customer_id",
        raw_columns=RAW_COLUMNS["customers"],
        derive={
            "customer_id": parse_integer(c("customer_id")),
            "full_name": strip_text(c("full_name")),
            "email": normalize_email(c("email")),
            "phone": normalize_phone(c("phone")),
            "city": c("city"),
            "created_at": _timestamp(c("created_at"), date_format),
        },
        rules=[Rule("missing_customer_id", c("customer_id").isNull(), F.lit(REASON_MISSING_CUSTOMER))],
        dedup=Dedup(
            key="v_email",
            code="duplicate_email",
            reason=_text(REASON_DUPLICATE_EMAIL, c("v_email")),
            nulls_equal=nulls_equal,
        ),
        output=("customer_id", "full_name", "email", "phone", "city", "created_at"),
        typed=(("customer_id", "customer_id"),),
    )


def orders_spec() -> CleaningSpec:
    """Orders: parse mixed dates; require date, customer, positive quantity."""
    c = F.col
    return CleaningSpec(
        source="orders",
        id_column="order_id",
        raw_columns=RAW_COLUMNS["orders"],
        null_tokens=False,
        derive={
            "order_key": _key("order_id"),
            "order_id": parse_integer(c("order_id")),
            "customer_id": parse_integer(c("customer_id")),
            "product_id": parse_integer(c("product_id")),
            "quantity": parse_integer(c("quantity"), "int"),
            "quantity_value": parse_number(c("quantity")),
            "unit_price": parse_decimal(c("unit_price")),
            "currency": c("currency"),
            "status": c("status"),
            "order_timestamp": parse_timestamp_mixed(c("order_timestamp")),
        },
        rules=[
            Rule("invalid_timestamp", c("v_order_timestamp").isNull(), F.lit(REASON_INVALID_DATE)),
            Rule("missing_customer_id", c("customer_id").isNull(), F.lit(REASON_MISSING_CUSTOMER)),
            Rule("non_positive_quantity", c("v_quantity_value") <= 0,
                 _text(REASON_BAD_QUANTITY, c("quantity"))),
            Rule("missing_quantity", c("v_quantity_value").isNull()),
        ],
        dedup=Dedup(key="v_order_key"),
        output=("order_id", "customer_id", "product_id", "quantity", "unit_price", "currency",
                "status", "order_timestamp"),
        typed=(("order_id", "order_id"), ("customer_id", "customer_id"),
               ("product_id", "product_id"), ("quantity", "quantity"),
               ("unit_price", "unit_price")),
    )


def products_spec(boolean_mode: str = "truthy") -> CleaningSpec:
    """Products: strip text, cast the flag, require a positive price, keep the first per id.

    ``boolean_mode`` is ``truthy`` (false only for numeric zero or ``false``)
    or ``locale`` (localised words; anything else NULL).
    """
    c = F.col
    if boolean_mode == "truthy":
        active = parse_bool_truthy(c("is_active"))
    elif boolean_mode == "locale":
        active = parse_bool_locale(c("is_active"))
    else:
        raise ValueError(f"unknown boolean mode {boolean_mode!r}")
    return CleaningSpec(
        source="products",
        id_column="product_id",
        raw_columns=RAW_COLUMNS["products"],
        derive={
            "product_key": _key("product_id"),
            "product_id": parse_integer(c("product_id")),
            "product_name": strip_text(c("product_name")),
            "category": strip_text(c("category")),
            "price": parse_decimal(c("price")),
            "price_value": parse_number(c("price")),
            "currency": c("currency"),
            "is_active": active,
        },
        rules=[
            Rule("non_positive_price", c("v_price_value") <= 0, _text(REASON_BAD_PRICE, c("price"))),
            Rule("missing_price", c("v_price_value").isNull()),
        ],
        dedup=Dedup(key="v_product_key", reason=F.lit(REASON_DUPLICATE_PRODUCT)),
        output=("product_id", "product_name", "category", "price", "currency", "is_active"),
        typed=(("product_id", "product_id"), ("price", "price")),
    )


def payments_spec(time_format: str | None = PAYMENT_TIME_FORMAT) -> CleaningSpec:
    """Payments: require a positive numeric amount, default the method."""
    c = F.col
    return CleaningSpec(
        source="payments",
        id_column="payment_id",
        raw_columns=RAW_COLUMNS["payments"],
        derive={
            "payment_key": _key("payment_id"),
            "payment_id": parse_integer(c("payment_id")),
            "order_id": parse_integer(c("order_id")),
            "amount": parse_decimal(c("amount")),
            "amount_value": parse_number(c("amount")),
            "currency": c("currency"),
            "payment_method": F.coalesce(c("payment_method"), F.lit("unknown")),
            "payment_timestamp": _timestamp(c("payment_timestamp"), time_format),
        },
        rules=[
            Rule("invalid_amount", c("v_amount_value").isNull(), F.lit(REASON_BAD_AMOUNT)),
            Rule("non_positive_amount", c("v_amount_value") <= 0,
                 _text(REASON_NON_POSITIVE_AMOUNT, c("amount"))),
        ],
        dedup=Dedup(key="v_payment_key"),
        output=("payment_id", "order_id", "amount", "currency", "payment_method",
                "payment_timestamp"),
        typed=(("payment_id", "payment_id"), ("order_id", "order_id"), ("amount", "amount")),
    )


def events_spec(time_format: str | None = EVENT_TIME_FORMAT) -> CleaningSpec:
    """Events: require a time and a customer, keep the first per event id."""
    c = F.col
    return CleaningSpec(
        source="events",
        id_column="event_id",
        raw_columns=RAW_COLUMNS["events"],
        derive={
            "event_id": parse_integer(c("event_id")),
            "customer_id": parse_integer(c("customer_id")),
            "product_id": parse_integer(c("product_id")),
            "event_type": c("event_type"),
            "event_timestamp": _timestamp(c("event_timestamp"), time_format),
        },
        rules=[
            Rule("invalid_timestamp", c("v_event_timestamp").isNull(), F.lit(REASON_INVALID_TIMESTAMP)),
            Rule("missing_customer_id", c("customer_id").isNull(), F.lit(REASON_MISSING_CUSTOMER)),
        ],
        dedup=Dedup(key="event_id"),
        output=("event_id", "customer_id", "product_id", "event_type", "event_timestamp"),
        typed=(("event_id", "event_id"), ("customer_id", "customer_id"),
               ("product_id", "product_id")),
    )


def default_specs() -> dict[str, CleaningSpec]:
    """The specification of every source under default options."""
    return {
        "customers": customers_spec(),
        "orders": orders_spec(),
        "products": products_spec(),
        "payments": payments_spec(),
        "events": events_spec(),
    }


def tag_all(raw: dict[str, DataFrame], specs: dict[str, CleaningSpec] | None = None,
            order_col: str = "rec_no", passthrough: dict[str, tuple[str, ...]] | None = None
            ) -> dict[str, DataFrame]:
    """Tag every source of ``raw`` with its spec."""
    specs = specs or default_specs()
    passthrough = passthrough or {}
    return {
        name: tag_records(df, specs[name], order_col, passthrough.get(name, ()))
        for name, df in raw.items()
    }


def reject_log(tagged: dict[str, DataFrame], specs: dict[str, CleaningSpec] | None = None,
               order_col: str = "rec_no") -> DataFrame:
    """Every rejected record of all sources, logged and silent, in one frame."""
    specs = specs or default_specs()
    parts = [rejected_rows(df, specs[name], order_col) for name, df in tagged.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _clean(df: DataFrame, spec: CleaningSpec, order_col: str) -> DataFrame:
    return clean_records(df, spec, order_col)


def clean_customers(df: DataFrame, order_col: str = "rec_no", nulls_equal: bool = True) -> DataFrame:
    """Clean customers; ``nulls_equal=False`` keeps every customer without an email."""
    return _clean(df, customers_spec(nulls_equal=nulls_equal), order_col)


def clean_orders(df: DataFrame, order_col: str = "rec_no") -> DataFrame:
    """Clean orders."""
    return _clean(df, orders_spec(), order_col)


def clean_products(df: DataFrame, order_col: str = "rec_no", boolean_mode: str = "truthy") -> DataFrame:
    """Clean products; ``boolean_mode='locale'`` reads localised flags."""
    return _clean(df, products_spec(boolean_mode), order_col)


def clean_payments(df: DataFrame, order_col: str = "rec_no") -> DataFrame:
    """Clean payments."""
    return _clean(df, payments_spec(), order_col)


def clean_events(df: DataFrame, order_col: str = "rec_no") -> DataFrame:
    """Clean events."""
    return _clean(df, events_spec(), order_col)
