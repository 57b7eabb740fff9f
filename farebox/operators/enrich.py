"""Zone enrichment: borough and service zone for both ends of a trip.

The zone lookup is a dimension of a few hundred rows, which Spark broadcasts by
its size, so both lookups run inside the scan stage with no shuffle. A lookup too
large for that is joined by a shuffle, which adaptive execution can split when a
hot location skews it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def zone_side(zones: DataFrame, prefix: str) -> DataFrame:
    """The lookup renamed for one trip end: ``<prefix>_LocationID``, borough, service zone."""
    return zones.select(
        F.col("LocationID").alias(f"_{prefix}_LocationID"),
        F.col("Borough").alias(f"{prefix}_borough"),
        F.col("service_zone").alias(f"{prefix}_service_zone"),
    )


def enrich_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trip columns plus pickup/dropoff borough and service zone (two left joins).

    An unmatched or NULL id gives NULLs; an id listed k times in the lookup
    yields k rows, as an equi-join does. Zone text is copied exactly.
    """
    lookup = zones.select("LocationID", "Borough", "service_zone")
    pu, do = zone_side(lookup, "pickup"), zone_side(lookup, "dropoff")
    keep = list(trips.columns)
    joined = trips.join(pu, trips["PULocationID"] == pu["_pickup_LocationID"], "left").join(
        do, trips["DOLocationID"] == do["_dropoff_LocationID"], "left"
    )
    zone_cols = ["pickup_borough", "pickup_service_zone", "dropoff_borough", "dropoff_service_zone"]
    return joined.select(*keep, *zone_cols)
