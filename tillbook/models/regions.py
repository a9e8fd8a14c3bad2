"""Infer the chain's price regions, which are not recorded in the source tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.components import connected_components
from tillbook.operators.groups import LargeGroups


def price_regions(raw_features: DataFrame) -> DataFrame:
    """Group stores linked, directly or transitively, by reporting the same CPI in the same week.

    Each store gets an edge to the minimum store ID with the same reading, which keeps the edge
    count linear rather than quadratic.
    """
    readings = raw_features.select("store", "date", "cpi").dropna().distinct()
    edges = LargeGroups("date", "cpi").totals(readings, anchor=F.min("store"))
    components = connected_components(edges, "store", "anchor")
    regions = (
        raw_features.select("store")
        .dropna()
        .distinct()
        .join(components.withColumnRenamed("node", "store"), "store", "left")
        .select("store", F.coalesce("component", "store").alias("region_id"))
    )
    return LargeGroups("region_id").totals(regions, region_size=F.count("*"))
