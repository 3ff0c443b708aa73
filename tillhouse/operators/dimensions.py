"""The six dimension tables used to enrich facts, and their lookup joins.

No lookup uses a broadcast hint. Spark broadcasts a dimension while its measured size allows, and
otherwise shuffles it, with adaptive query execution splitting skewed partitions.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Dimensions:
    """Current snapshot of the dimension tables, each with a unique `id`."""

    user_info: DataFrame
    base_province: DataFrame
    sku_info: DataFrame
    spu_info: DataFrame
    base_trademark: DataFrame
    base_category3: DataFrame

    @classmethod
    def of(cls, users: DataFrame, skus: DataFrame, base: DataFrame) -> Dimensions:
        """Build from the user and SKU tables and the combined table of the four small dimensions."""

        def select_dimension(dim: str, name_alias: str, *extra_cols: str) -> DataFrame:
            return base.where(F.col("dim") == dim).select(
                "id", F.col("name").alias(name_alias), *extra_cols
            )

        return cls(
            user_info=users,
            base_province=select_dimension(
                "province", "name", "area_code", "iso_code", "iso_3166_2"
            ),
            sku_info=skus,
            spu_info=select_dimension("spu", "spu_name"),
            base_trademark=select_dimension("trademark", "tm_name"),
            base_category3=select_dimension("category3", "name"),
        )

    def cut_to(self, referenced_ids: Mapping[str, DataFrame]) -> Dimensions:
        """Return a copy with each dimension named in `referenced_ids` pruned to those ids."""
        pruned = {
            name: prune_dimension(getattr(self, name), ids, "id")
            for name, ids in referenced_ids.items()
        }
        return replace(self, **pruned)


DIMENSION_NAMES = tuple(field.name for field in fields(Dimensions))


def get_referenced_ids(batch: DataFrame) -> dict[str, DataFrame]:
    """Return the ids a cached batch references in the two growing dimensions (user and SKU)."""
    return {
        dimension: batch.select(F.col(key).alias("id")).distinct()
        for dimension, key in (("user_info", "user_id"), ("sku_info", "sku_id"))
        if key in batch.columns
    }


def prune_dimension(dimension: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Filter a dimension to the ids referenced by the `key` column of `rows`.

    A left join cannot broadcast its left side, but this semi join can broadcast that side's keys.
    A micro-batch therefore only scans a large dimension instead of shuffling it.
    """
    return dimension.join(
        rows.select(F.col(key).alias("id")).distinct(), "id", "left_semi"
    )


def lookup_dimension(
    rows: DataFrame, key: str, dimension: DataFrame, *columns: str, **aliases: str
) -> DataFrame:
    """Left join dimension attributes onto `rows`, matching `key` to the dimension's `id`.

    Pass columns by name, or as `new_name="name"` to alias them. They replace any columns of the
    same name in `rows` and are null for unmatched keys.
    """
    column_mapping = {**{name: name for name in columns}, **aliases}
    attributes = dimension.select(
        F.col("id").alias(key),
        *[F.col(old).alias(new) for new, old in column_mapping.items()],
    )
    return rows.drop(*column_mapping).join(attributes, key, "left")


def with_product(rows: DataFrame, dimensions: Dimensions, price_as: str) -> DataFrame:
    """Add the SKU's current name and price, along with its product, brand and category."""
    foreign_keys = ("spu_id", "tm_id", "category3_id")
    rows = lookup_dimension(
        rows,
        "sku_id",
        dimensions.sku_info,
        "sku_name",
        *foreign_keys,
        **{price_as: "price"},
    )
    rows = lookup_dimension(rows, "spu_id", dimensions.spu_info, "spu_name")
    rows = lookup_dimension(rows, "tm_id", dimensions.base_trademark, "tm_name")
    return lookup_dimension(
        rows, "category3_id", dimensions.base_category3, category3_name="name"
    )


def with_province(rows: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add the province's name, area code and ISO codes."""
    return lookup_dimension(
        rows,
        "province_id",
        dimensions.base_province,
        province_name="name",
        province_area_code="area_code",
        province_iso_code="iso_code",
        province_3166_2_code="iso_3166_2",
    )
