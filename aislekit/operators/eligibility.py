"""Which orders and app events count for the delivery mart, and how their
service and delivery type are named.

The business rules are ordered rule lists (first match wins), kept here as
data so that each list reads in the order the business states it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislekit.functions.rules import (
    first_match,
    is_integer_literal,
    lookup,
    names_in,
    valid_id,
)

# --- Orders ---------------------------------------------------------------

# Order sources that belong to the delivery business.
ORDER_SOURCES = ("Own wl2", "Аптеки Собственные")
PHARMACY_SOURCE = "Аптеки Собственные"

DELIVERY = "Доставка"
PICKUP = "Самовывоз"
UNATTRIBUTED = "Не удалось аттрибуцировать"

# Warehouse format code -> service, checked after the pet-goods store format
# and the pharmacy source.
FORMAT_SERVICES = {"БФ": "Гипермаркет", "МА": "Аптека", "МК": "Косметик", "МД": "Экспресс"}
PET_GOODS_FORMAT = "Sellers/BH"
PET_GOODS_SERVICE = "Зоотовары"
DEFAULT_ORDER_SERVICE = "Экспресс"
PICKUP_FORMAT = "МА"


def order_delivery_type() -> Column:
    return first_match(
        [
            (F.col("order_type") == DELIVERY, DELIVERY),
            (F.col("order_type") == PICKUP, PICKUP),
            (F.col("whs_frmt") == PICKUP_FORMAT, PICKUP),
            (F.col("whs_frmt").isNull(), DELIVERY),
        ],
        "",
    )


def order_service() -> Column:
    cases = [
        (F.col("store_format") == PET_GOODS_FORMAT, PET_GOODS_SERVICE),
        (F.col("order_source") == PHARMACY_SOURCE, "Аптека"),
    ]
    cases += [(F.col("whs_frmt") == code, svc) for code, svc in FORMAT_SERVICES.items()]
    return first_match(cases, DEFAULT_ORDER_SERVICE)


def order_rules(orders: DataFrame) -> DataFrame:
    """Eligible order rows with mapped keys and price (copies kept)."""
    eligible = orders.where(
        (F.col("is_cancelled") == 0)
        & F.col("order_source").isin(*ORDER_SOURCES)
        & valid_id("user_id")
    )
    return eligible.select(
        "order_id",
        "user_id",
        F.col("created_dt").alias("event_date"),
        "created_ts",
        "load_ts",
        F.lower("os_name").alias("os_name"),
        "city",
        order_delivery_type().alias("delivery_type"),
        order_service().alias("service_name"),
        "app_version",
        F.coalesce("qr_code_s", "final_price", "initial_price").alias("order_price"),
        "loyalty_card_id",
        "list_sku",
        "store_id",
    )


def mapped_orders(orders: DataFrame) -> DataFrame:
    """Eligible orders, one row per order, with mapped keys and price.

    Copies of an order are identical rows, so deduplicating on
    (event_date, order_id) equals deduplicating on order_id, and leaves the
    rows hash-partitioned on the economics join key.
    """
    return order_rules(orders).dropDuplicates(["event_date", "order_id"])


ELIGIBLE_ORDER_COLUMNS = (
    "order_id",
    "user_id",
    "event_date",
    "created_ts",
    "os_name",
    "city",
    "delivery_type",
    "service_name",
    "app_version",
    "order_price",
    "loyalty_card_id",
    "list_sku",
)


def eligible_orders(orders: DataFrame) -> DataFrame:
    """Orders that count for the mart (one row per order id)."""
    return mapped_orders(orders).select(*ELIGIBLE_ORDER_COLUMNS)


# --- Events ---------------------------------------------------------------

# The fifteen funnel steps and the event names that reach each; their union is
# the allow-list of events the mart reads.
FUNNEL_STEPS: dict[str, tuple[str, ...]] = {
    "app_launch_flg": ("app_launch",),
    "catalog_main_flg": (
        "delivery_catalogScreen_view",
        "delivery_catalogScreen_categoryLvl2Snippet_snippetCard_visible",
        "delivery_catalogScreen_categoryLvl2Snippet_snippetCard_view",
    ),
    "catalog_listing_flg": (
        "delivery_itemScreen_view",
        "delivery_itemScreen_productListing_view",
        "delivery_itemScreen_item_visible",
        "delivery_itemScreen_item_view",
        "delivery_itemScreen_productListing_item_view",
    ),
    "search_main_flg": (
        "delivery_searchScreen_view",
        "delivery_searchScreen_searchInput_visible",
        "delivery_searchScreen_searchInput_view",
    ),
    "search_result_flg": (
        "delivery_searchScreen_searchResult_item_visible",
        "delivery_searchScreen_productListing_item_view",
        "delivery_searchScreen_searchResult_item_view",
    ),
    "product_screen_flg": ("delivery_productScreen_view",),
    "product_screen_to_cart_flg": ("delivery_productScreen_toCart_click",),
    "listing_to_cart_flg": (
        "delivery_itemScreen_toCart_click",
        "delivery_itemScreen_productListing_toCart_click",
    ),
    "listing_to_item_flg": (
        "delivery_itemScreen_item_click",
        "delivery_itemScreen_productListing_item_click",
    ),
    "search_screen_to_cart_flg": (
        "delivery_searchScreen_toCart_click",
        "delivery_searchScreen_productListing_toCart_click",
    ),
    "purchase_flg": ("delivery_purchase_verified",),
    "cart_visit_flg": ("cart_cartScreen_view",),
    "cart_2_checkout_flg": ("cart_cartScreen_checkoutButton_click",),
    "checkout_visit_flg": ("checkout_checkoutScreen_view",),
    "pay_button_pushed_flg": ("checkout_checkoutScreen_checkoutButton_click",),
}
FLAG_COLUMNS = tuple(FUNNEL_STEPS)
FUNNEL_EVENT_NAMES = tuple(n for names in FUNNEL_STEPS.values() for n in names)
LAUNCH_EVENT = "app_launch"
PURCHASE_EVENT = "delivery_purchase_verified"
EXCLUDED_SERVICE = "market"

# Lower-cased event service -> service; anything else is unattributed.
EVENT_SERVICES = {"cosmetic": "Косметик", "dostavka": "Гипермаркет", "express": "Экспресс", "apteka": "Аптека"}
# Lower-cased event delivery type -> delivery type.
EVENT_DELIVERY_TYPES = {"delivery": DELIVERY, "pickup": PICKUP}


def mapped_events(events: DataFrame, drop_numeric_services: bool = False) -> DataFrame:
    """Eligible events with mapped service and delivery type (copies kept:
    every consumer aggregates idempotently, so no extra shuffle is spent on
    deduplication here)."""
    raw_service = F.col("service_name")
    cond = (
        names_in("event_name", FUNNEL_EVENT_NAMES)
        & valid_id("user_id")
        & raw_service.isNotNull()
        & (F.lower(raw_service) != EXCLUDED_SERVICE)
    )
    if drop_numeric_services:
        cond = cond & ~is_integer_literal(raw_service)
    return events.where(cond).withColumns(
        {
            "raw_service_name": raw_service,
            "service_name": lookup(F.lower(raw_service), EVENT_SERVICES, UNATTRIBUTED),
            "delivery_type": lookup(F.lower("delivery_type"), EVENT_DELIVERY_TYPES, UNATTRIBUTED),
        }
    )


def eligible_events(events: DataFrame) -> DataFrame:
    """Events that feed the funnel, one row per event id."""
    return (
        mapped_events(events)
        .dropDuplicates(["event_id"])
        .select(
            "event_id",
            "event_date",
            "event_ts",
            "user_id",
            "event_name",
            "os_name",
            "service_name",
            "delivery_type",
        )
    )


def sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def sql_case(expr: str, mapping: dict[str, str], default: str) -> str:
    arms = " ".join(f"WHEN {expr} = '{k}' THEN '{v}'" for k, v in mapping.items())
    return f"CASE {arms} ELSE '{default}' END"


# Reference SQL (DuckDB) for eligible orders.
ELIGIBLE_ORDERS_SQL = f"""
SELECT DISTINCT ON (order_id)
  order_id, user_id, created_dt AS event_date, created_ts, lower(os_name) AS os_name, city,
  CASE WHEN order_type = 'Доставка' THEN 'Доставка'
       WHEN order_type = 'Самовывоз' THEN 'Самовывоз'
       WHEN whs_frmt = 'МА' THEN 'Самовывоз'
       WHEN whs_frmt IS NULL THEN 'Доставка'
       ELSE '' END AS delivery_type,
  CASE WHEN store_format = 'Sellers/BH' THEN 'Зоотовары'
       WHEN order_source = 'Аптеки Собственные' THEN 'Аптека'
       WHEN whs_frmt = 'БФ' THEN 'Гипермаркет'
       WHEN whs_frmt = 'МА' THEN 'Аптека'
       WHEN whs_frmt = 'МК' THEN 'Косметик'
       WHEN whs_frmt = 'МД' THEN 'Экспресс'
       ELSE 'Экспресс' END AS service_name,
  app_version, coalesce(qr_code_s, final_price, initial_price) AS order_price,
  loyalty_card_id, list_sku
FROM delivery_orders
WHERE is_cancelled = 0 AND order_source IN ('Own wl2', 'Аптеки Собственные')
  AND user_id IS NOT NULL AND user_id NOT IN ('', 'unknown')
"""

# Reference SQL (DuckDB) for eligible events.
ELIGIBLE_EVENTS_SQL = f"""
SELECT DISTINCT ON (event_id)
  event_id, event_date, event_ts, user_id, event_name, os_name,
  {sql_case('lower(service_name)', EVENT_SERVICES, UNATTRIBUTED)} AS service_name,
  {sql_case('lower(delivery_type)', EVENT_DELIVERY_TYPES, UNATTRIBUTED)} AS delivery_type
FROM app_events
WHERE event_name IN ({sql_list(FUNNEL_EVENT_NAMES)})
  AND user_id IS NOT NULL AND user_id NOT IN ('', 'unknown')
  AND service_name IS NOT NULL AND lower(service_name) <> 'market'
"""
