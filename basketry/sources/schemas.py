"""Declared schemas of every input and output table. Nothing is ever inferred."""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(),
    "double": T.DoubleType(), "boolean": T.BooleanType(),
    "array<float>": T.ArrayType(T.FloatType()), "array<double>": T.ArrayType(T.DoubleType()),
}


def _schema(ddl: str) -> T.StructType:
    """Schema from a flat "name type, ..." list (parsed here, so no session is needed)."""
    fields = []
    for part in ddl.split(", "):
        name, typ = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[typ.strip()], True))
    return T.StructType(fields)


DEPARTMENTS = _schema("department_id bigint, department string")
AISLES = _schema("aisle_id bigint, aisle string")
PRODUCTS = _schema("product_id bigint, product_name string, aisle_id bigint, department_id bigint")
PRODUCT_TEXT = _schema("product_id bigint, text string")
USERS = _schema("user_id bigint")
BASKET_ORDERS = _schema(
    "order_id bigint, user_id bigint, eval_set string, order_number double, order_dow double, "
    "order_hour_of_day double, days_since_prior_order double")
ORDER_PRODUCTS = _schema("order_id bigint, product_id bigint, add_to_cart_order int, reordered int")
REQUESTS = _schema(
    "request_id bigint, total int, user_id bigint, order_dow double, order_hour_of_day double")
DOCUMENTS = _schema("doc_id bigint, text string, lang string, source string, n_chars bigint")
EMBEDDINGS = _schema("vec_id bigint, embedding array<float>")

USER_PRODUCTS = _schema(
    "order_id bigint, product_id bigint, user_id bigint, add_to_cart_order int, reordered int, "
    "weight double")
PRODUCT_DIM = _schema(
    "product_id bigint, product_name string, aisle_id bigint, department_id bigint, aisle string, "
    "department string")
NEIGHBORS = _schema("id bigint, rank int, neighbor_id bigint, similarity double")
FACTORS = _schema("kind string, id bigint, features array<float>")
DOUBLE_FACTORS = _schema("kind string, id bigint, features array<double>")
REC_EDGES = _schema(
    "request_id bigint, src string, dst string, freq string, order_dow double, order_hour_of_day double")

TABLES: dict[str, T.StructType] = {
    "departments": DEPARTMENTS,
    "aisles": AISLES,
    "products": PRODUCTS,
    "product_text": PRODUCT_TEXT,
    "users": USERS,
    "basket_orders": BASKET_ORDERS,
    "order_products": ORDER_PRODUCTS,
    "requests": REQUESTS,
    "documents": DOCUMENTS,
    "embeddings": EMBEDDINGS,
}
