"""Run analyses against warehouse tables, which may combine data from multiple loads."""

from tillwise.dataset import Dataset
from tillwise.jobs import campaign_tables, context_tables, star_schema
from tillwise.operators.campaigns import ASSIGNMENTS, COUPONS, REDEMPTIONS
from tillwise.sources.warehouse import Warehouse

# Maps Dataset attributes to the warehouse tables that can override them.
_WAREHOUSE_TABLE_NAMES = {
    "households": "dim_households",
    "demographics": "dim_demographics",
    "products": "dim_products",
    "stores": "dim_stores",
    "campaigns": campaign_tables.CAMPAIGNS,
    "assignments": ASSIGNMENTS.name,
    "coupons": COUPONS.name,
    "redemptions": REDEMPTIONS.name,
    "weekly_inflation": context_tables.WEEKLY_INFLATION_TABLE,
    "weather": context_tables.WEATHER_TABLE,
}


def with_warehouse_tables(data: Dataset, warehouse: Warehouse) -> Dataset:
    """Return a Dataset that reads warehouse tables where they exist and falls back to `data` otherwise.

    Quarantined lines are included, since a line with an unknown product or store is still a real purchase.
    """
    tables = {
        name: warehouse.read(table)
        for name, table in _WAREHOUSE_TABLE_NAMES.items()
        if warehouse.exists(table)
    }
    if warehouse.exists(star_schema.FACT):
        quarantined_df = warehouse.read(star_schema.HELD_LINES).drop("reason")
        tables["lines"] = warehouse.read(star_schema.FACT).unionByName(quarantined_df)
    return data.replacing(**tables)
