"""Enrich fact rows with customer, engineer and exchange dimension attributes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fieldops.operators.joins import fits_broadcast, salted_join
from fieldops.operators.skew import estimate_salt_counts_per_key_set
from fieldops.sources.schemas import get_primary_key
from fieldops.sources.tables import Tables

# A job's customer, engineer and exchange each have a region, and these can differ.
_REGION_NAMES = {
    "dim_customers": "customer_region",
    "dim_engineers": "engineer_region",
    "dim_exchanges": "exchange_region",
}


def with_attributes(
    facts: DataFrame, tables: Tables, attributes: Sequence[str], row_id: Sequence[str]
) -> DataFrame:
    """Left join the requested dimension columns. Null or unmatched foreign keys yield nulls.

    Regions are named ``customer_region``, ``engineer_region`` and ``exchange_region``.
    """
    dimensions = {}
    for table, region_col in _REGION_NAMES.items():
        dimension = tables.read(table).withColumnRenamed("region", region_col)
        if dim_cols := [name for name in attributes if name in dimension.columns]:
            dimensions[get_primary_key(table)] = dimension.select(
                get_primary_key(table), *dim_cols
            )
    shuffle_keys = [
        key for key, dimension in dimensions.items() if not fits_broadcast(dimension)
    ]
    salt_counts = dict(
        zip(
            shuffle_keys,
            estimate_salt_counts_per_key_set(
                facts, [[key] for key in shuffle_keys], row_id
            ),
            strict=True,
        )
    )

    enriched_df = facts
    for key, dimension in dimensions.items():
        enriched_df = salted_join(
            enriched_df, dimension, [key], row_id, salt_counts.get(key, {})
        )
    return enriched_df.select(*facts.columns, *attributes)
