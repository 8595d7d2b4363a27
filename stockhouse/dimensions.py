"""SCD Type 2 product and warehouse dimensions, and lookups that join stock rows to their versions."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockhouse.operators.changes import supersede_versions
from stockhouse.operators.groups import last_per_key
from stockhouse.operators.joins import lookup_join
from stockhouse.schemas import OPEN_END_DATE


def current(versions: DataFrame) -> DataFrame:
    """Return the rows flagged as current. A corrupt history may have several per natural key, or none."""
    return versions.filter("is_current")


@dataclass(frozen=True)
class Dimension:
    """An SCD Type 2 dimension and the columns that join it to the stock tables."""

    label: str
    table: str
    surrogate_key: str
    fact_key: str
    id: str
    name: str
    open_end: datetime | None

    def newest(self, versions: DataFrame, *columns: str) -> DataFrame:
        """Return the version with the highest surrogate key for each natural key."""
        return last_per_key(versions, [self.id], [self.surrogate_key, *columns])

    def resolve(
        self,
        fact: DataFrame,
        versions: DataFrame,
        columns: Sequence[str],
        how: str = "left",
    ) -> DataFrame:
        """Join dimension columns to fact rows on the surrogate key, whether or not the version is current."""
        lookup = versions.select(
            F.col(self.surrogate_key).alias(self.fact_key), *columns
        )
        return lookup_join(fact, lookup, [self.fact_key], how)

    def advance(
        self, versions: DataFrame, new_versions: DataFrame, effective_at: datetime
    ) -> DataFrame:
        """Supersede matching current versions with ``new_versions``; return the history with an ``action`` per row."""
        return supersede_versions(
            versions, new_versions, [self.id], effective_at, self.open_end
        )


PRODUCT = Dimension(
    label="product",
    table="dim_products_history",
    surrogate_key="pk_id",
    fact_key="fk_product_id",
    id="product_id",
    name="product_name",
    open_end=None,
)
WAREHOUSE = Dimension(
    label="warehouse",
    table="dim_warehouses",
    surrogate_key="warehouse_id_pk",
    fact_key="fk_warehouse_id",
    id="warehouse_id",
    name="warehouse_name",
    open_end=OPEN_END_DATE,
)


def catalogue(products: DataFrame, *columns: str) -> DataFrame:
    """Return the current product versions, deduplicated by keeping the highest ``pk_id`` per product."""
    return PRODUCT.newest(current(products), *columns)


def with_names(
    fact: DataFrame, products: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Add product and warehouse names to fact rows. A null or unmatched foreign key gives a null name."""
    return WAREHOUSE.resolve(
        PRODUCT.resolve(fact, products, [PRODUCT.name]), warehouses, [WAREHOUSE.name]
    )


def with_natural_keys(
    fact: DataFrame, products: DataFrame, warehouses: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add product and warehouse natural keys to fact rows. By default, keep only rows that match both dimensions."""
    return WAREHOUSE.resolve(
        PRODUCT.resolve(fact, products, [PRODUCT.id], how),
        warehouses,
        [WAREHOUSE.id],
        how,
    )
