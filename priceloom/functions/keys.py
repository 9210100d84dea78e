"""Key columns and the descriptive column groups that accompany them."""

# Identifies one seller in one marketplace. Monetary amounts are never summed across storefronts.
STOREFRONT_KEY = ("user_id", "marketplace")
PRODUCT_KEY = (*STOREFRONT_KEY, "sku")
PRODUCT_DAY_KEY = (*PRODUCT_KEY, "order_date")

# Non-key string attributes of a product. Roll-ups take the maximum value.
DESCRIPTOR_COLUMNS = ("seller_connection_id", "marketplace_id", "asin", "currency_code")

# Key and descriptor columns in report order.
LISTING_COLUMNS = (
    "user_id",
    "seller_connection_id",
    "marketplace",
    "marketplace_id",
    "sku",
    "asin",
)
PRODUCT_HEADER_COLUMNS = (*LISTING_COLUMNS, "currency_code")
STOREFRONT_HEADER_COLUMNS = (
    "user_id",
    "seller_connection_id",
    "marketplace",
    "marketplace_id",
    "currency_code",
)
