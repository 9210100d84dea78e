"""Schema definitions for all input tables."""

from dataclasses import dataclass

PRICE_TYPE = "decimal(10,2)"

PLANS = "optimization_plans"
ITEMS = "optimization_plan_items"
RECOMMENDATIONS = "optimization_recommendations"
EXPERIMENTS = "optimization_experiments"
PLAN_TABLES = (PLANS, ITEMS, RECOMMENDATIONS, EXPERIMENTS)


@dataclass(frozen=True)
class Field:
    """A column definition. ``required``, ``default`` and ``serial`` apply to inserts into the plan tables.

    ``default`` is a SQL expression evaluated against the insert request. The store auto-increments ``serial`` columns.
    """

    name: str
    type: str = "string"
    required: bool = False
    default: str | None = None
    serial: bool = False


def _required_field(
    name: str, data_type: str = "string", default: str | None = None
) -> Field:
    return Field(name, data_type, required=True, default=default)


def _audit_timestamp_field(name: str) -> Field:
    return _required_field(name, "timestamp", default="received_at")


_SERIAL_ID_FIELD = Field("id", "bigint", required=True, serial=True)
_PLAN_PRODUCT_FIELDS = (
    _required_field("user_id"),
    _required_field("marketplace"),
    _required_field("sku"),
    Field("asin"),
    Field("currency_code"),
    _required_field("goal"),
)
_PRODUCT_COST_FIELDS = (
    Field("user_id"),
    Field("marketplace"),
    Field("sku"),
    Field("cogs", PRICE_TYPE),
    Field("fba_fee", PRICE_TYPE),
    Field("amazon_fee_percent", "decimal(5,2)"),
)
_ORDER_LINE_FIELDS = (
    Field("user_id"),
    Field("seller_connection_id"),
    Field("marketplace"),
    Field("marketplace_id"),
    Field("sku"),
    Field("asin"),
    Field("order_date", "date"),
    Field("price", PRICE_TYPE),
    Field("quantity", "int"),
    Field("currency_code"),
    Field("order_status"),
    Field("imported_at", "timestamp"),
)

SCHEMAS: dict[str, tuple[Field, ...]] = {
    "order_lines": (Field("id", "bigint"), *_ORDER_LINE_FIELDS),
    "order_changes": (
        Field("id", "bigint"),
        Field("version", "bigint"),
        Field("removed", "boolean"),
        *_ORDER_LINE_FIELDS,
    ),
    "ad_reports": (
        Field("user_id"),
        Field("seller_connection_id"),
        Field("marketplace"),
        Field("sku"),
        Field("asin"),
        Field("report_date", "date"),
        Field("impressions", "int"),
        Field("clicks", "int"),
        Field("ads_units", "int"),
        Field("ads_spend", "decimal(14,2)"),
        Field("ads_sales_revenue", "decimal(14,2)"),
    ),
    "stock_levels": (
        Field("user_id"),
        Field("marketplace"),
        Field("sku"),
        Field("stock_date", "date"),
        Field("available_units", "int"),
        Field("is_listed", "boolean"),
    ),
    "product_costs": _PRODUCT_COST_FIELDS,
    "cost_edits": (
        Field("edit_id", "bigint"),
        *_PRODUCT_COST_FIELDS,
        Field("edited_at", "timestamp"),
    ),
    PLANS: (
        _required_field("id"),
        _required_field("user_id"),
        _required_field("status", default="'active'"),
        _required_field("default_goal"),
        _required_field("min_price_delta_percent", PRICE_TYPE, default="10"),
        _required_field("max_price_delta_percent", PRICE_TYPE, default="15"),
        _audit_timestamp_field("created_at"),
        _audit_timestamp_field("updated_at"),
    ),
    ITEMS: (
        _required_field("id"),
        _required_field("plan_id"),
        *_PLAN_PRODUCT_FIELDS,
        _required_field("min_price_delta_percent", PRICE_TYPE),
        _required_field("max_price_delta_percent", PRICE_TYPE),
        _required_field("status", default="'active'"),
        _audit_timestamp_field("created_at"),
        _audit_timestamp_field("updated_at"),
    ),
    RECOMMENDATIONS: (
        _SERIAL_ID_FIELD,
        Field("plan_item_id"),
        *_PLAN_PRODUCT_FIELDS,
        _required_field("algorithm_mode"),
        _required_field("status", default="'new'"),
        Field("current_price", PRICE_TYPE),
        Field("recommended_price", PRICE_TYPE),
        Field("min_allowed_price", PRICE_TYPE),
        Field("max_allowed_price", PRICE_TYPE),
        Field("pricing_evidence_score", "decimal(5,2)"),
        Field("pricing_evidence_label"),
        Field("modeling_price_points", "int"),
        Field("effective_price_points", "int"),
        Field("expected_revenue_60d", "decimal(18,2)"),
        Field("expected_profit_60d", "decimal(18,2)"),
        Field("expected_revenue_uplift", "decimal(18,2)"),
        Field("expected_profit_uplift", "decimal(18,2)"),
        Field("reason"),
        _audit_timestamp_field("created_at"),
    ),
    EXPERIMENTS: (
        _SERIAL_ID_FIELD,
        Field("recommendation_id", "bigint"),
        Field("plan_item_id"),
        *_PLAN_PRODUCT_FIELDS,
        _required_field("tested_price", PRICE_TYPE),
        Field("previous_price", PRICE_TYPE),
        _audit_timestamp_field("started_at"),
        Field("ended_at", "timestamp"),
        _required_field("status", default="'running'"),
        Field("units", "int"),
        Field("orders", "int"),
        Field("revenue", "decimal(24,2)"),
        Field("profit", "decimal(28,6)"),
        Field("ads_spend", "decimal(24,2)"),
        _required_field("discount_contaminated", "boolean", default="false"),
        Field("validity_score", "double"),
        _audit_timestamp_field("created_at"),
        _audit_timestamp_field("updated_at"),
    ),
    "plan_inserts": (
        Field("request_id", "bigint"),
        Field("target_table"),
        Field("payload"),
        Field("received_at", "timestamp"),
    ),
    "plan_deletions": (
        Field("deletion_id", "bigint"),
        Field("plan_id"),
        Field("plan_item_id"),
        Field("recommendation_id", "bigint"),
        Field("requested_at", "timestamp"),
    ),
}


def column_names(table_name: str) -> list[str]:
    """Return the table's column names in schema order."""
    return [field.name for field in SCHEMAS[table_name]]


def get_schema_ddl(table_name: str) -> str:
    """Return the table's schema as a DDL string for Spark readers."""
    return ", ".join(f"{field.name} {field.type}" for field in SCHEMAS[table_name])
