"""The product hierarchy: department > commodity > sub-commodity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.sources.scratch import materialize

LEVELS = ("department", "commodity", "sub_commodity")


def hierarchy_nodes(products: DataFrame, level: str) -> DataFrame:
    """Return the non-null nodes at `level` with their path, `node_id`, `parent_id` and product count.

    IDs are hashes of the path, so they are stable across loads without a lookup of existing IDs. A null parent name
    is hashed as part of the path but has no node of its own, so its children have a null `parent_id`.
    """
    path = LEVELS[: LEVELS.index(level) + 1]

    def hash_path(path_columns: tuple[str, ...]) -> Column:
        digest = F.substring(F.sha2(F.to_json(F.array(*path_columns)), 256), 1, 32)
        return F.when(F.col(path_columns[-1]).isNotNull(), digest)

    nodes = (
        products.filter(F.col(level).isNotNull())
        .groupBy(*path)
        .agg(F.count("*").alias("n_products"))
    )
    parent_id = hash_path(path[:-1]) if len(path) > 1 else F.lit(None).cast("string")
    return nodes.select(
        hash_path(path).alias("node_id"),
        parent_id.alias("parent_id"),
        *path,
        "n_products",
    )


def encode_categories(products: DataFrame, *levels: str) -> tuple[DataFrame, DataFrame]:
    """Dictionary-encode the given levels and return the product-to-`category` and `category`-to-names lookups.

    Integer codes are cheaper to group, shuffle and sort by than strings. Codes are assigned in name order, with
    nulls last.
    """
    name_window = Window.orderBy(
        *[F.asc_nulls_last(f"names.{level}") for level in levels]
    )
    product_categories = products.select("product_id", F.struct(*levels).alias("names"))
    category_codes = (
        product_categories.select("names")
        .distinct()
        .withColumn("category", F.row_number().over(name_window))
    )
    encoded = materialize(product_categories.join(category_codes, "names"))
    return (
        encoded.select("product_id", "category"),
        encoded.select("category", "names.*").distinct(),
    )
