"""Page classification by URL path.

A page is keyed by ``(page_type, page_id)``; the id is unique only within its
type.  The first rule that matches gives the type, and the same rule's capture
group gives the id.  Matching is case-sensitive and digits are ASCII 0-9.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Page rules in priority order: page type, what it is, and the pattern whose
# first group is the page id.  The product rule is greedy: the id is the digit
# run after the last '/' that is followed by a digit.
PAGE_RULES = (
    (1, "product", r"^/product(?s:.*)/([0-9]+)"),
    (2, "catalog listing", r"^/catalog/([0-9]+)/list"),
    (3, "catalog", r"^/catalog/([0-9]+)"),
    (4, "offer", r"^/offer/((?s:.*))"),
    (5, "collection", r"^/collections/((?s:.*))"),
    (6, "brand", r"^/brands/((?s:.*))"),
    (7, "article", r"^/articles/((?s:.*))"),
)

PAGE_TYPE_NAMES = {page_type: name for page_type, name, _ in PAGE_RULES}

# Rules 4-7 match a fixed prefix and keep the rest of the path as the id, so
# they are evaluated as prefix tests plus a substring instead of a regex.
_PREFIX_RULES = ((4, "/offer/"), (5, "/collections/"), (6, "/brands/"), (7, "/articles/"))


def rule_captures(path: Column) -> list[Column]:
    """The three regex captures the rules need, as named columns to compute once per row."""
    return [F.regexp_extract(path, PAGE_RULES[0][2], 1).alias("_rule_product"),
            F.regexp_extract(path, PAGE_RULES[1][2], 1).alias("_rule_listing"),
            F.regexp_extract(path, PAGE_RULES[2][2], 1).alias("_rule_catalog")]


def _first_match(path: Column, product: Column, listing: Column, catalog: Column) -> tuple[Column, Column]:
    rules = [
        (1, path.startswith("/product") & (product != ""), product),
        (2, path.startswith("/catalog/") & (listing != ""), listing),
        (3, path.startswith("/catalog/") & (catalog != ""), catalog),
    ]
    for page_type, prefix in _PREFIX_RULES:
        rules.append((page_type, path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30)))
    type_expr = F.when(rules[0][1], F.lit(rules[0][0]))
    id_expr = F.when(rules[0][1], rules[0][2])
    for page_type, matched, page_id in rules[1:]:
        type_expr = type_expr.when(matched, F.lit(page_type))
        id_expr = id_expr.when(matched, page_id)
    return type_expr.cast("int"), id_expr


def with_page(df: DataFrame, path: Column, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``_path``, ``page_type`` and ``page_id`` (NULL when no rule matches).

    The path and the rule captures are computed in their own projection, so
    each is evaluated once per row however many rules refer to it.
    """
    staged = df.select(*keep, path.alias("_path")).select(*keep, "_path", *rule_captures(F.col("_path")))
    page_type, page_id = _first_match(F.col("_path"), F.col("_rule_product"), F.col("_rule_listing"),
                                      F.col("_rule_catalog"))
    return staged.select(*keep, "_path", page_type.alias("page_type"), page_id.alias("page_id"))


def classify(path: Column) -> tuple[Column, Column]:
    """``(page_type, page_id)`` of a path as two standalone expressions (small inputs and tests)."""
    return _first_match(path, *[F.regexp_extract(path, rule[2], 1) for rule in PAGE_RULES[:3]])
