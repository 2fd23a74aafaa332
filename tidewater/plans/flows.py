"""Where taxis end up when they go from trip to trip."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources import lake

# The share of moves that follow a trip; the others go to any zone.
FOLLOWED = 0.85
# Zone pairs are few however many trips there are. More than this many are refused.
MOST_PAIRS = 5_000_000


def zone_centrality(trips: DataFrame, followed: float = FOLLOWED) -> DataFrame:
    """``LocationID, centrality``: the share of moves that end in each zone in the long run.

    A taxi follows one of the trips that start where it stands, each equally likely, with
    probability ``followed``; otherwise, and from zones where no trip starts, it goes to any zone.
    Spark counts the trips between zones. The counts, bounded by the number of zone pairs, are
    then iterated until rounding hides any change.
    """
    spark = trips.sparkSession
    pairs = trips.groupBy("PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("n"))
    flows = pairs.filter("PULocationID IS NOT NULL AND DOLocationID IS NOT NULL").limit(MOST_PAIRS + 1).toPandas()
    if len(flows) > MOST_PAIRS:
        raise ValueError(f"more than {MOST_PAIRS} pairs of zones")
    schema = "LocationID int, centrality double"
    if not len(flows):
        return spark.createDataFrame([], schema)
    zones, places = np.unique(flows[["PULocationID", "DOLocationID"]].to_numpy(), return_inverse=True)
    start, end = places.reshape(-1, 2).T
    leaving = np.bincount(start, flows["n"], len(zones))
    chance = flows["n"].to_numpy() / leaving[start]
    share = np.full(len(zones), 1 / len(zones))
    # Each round takes at least the share 1 - followed off the distance to the solution.
    for _ in range(math.ceil(math.log(1e-17) / math.log(followed))):
        arriving = followed * np.bincount(end, share[start] * chance, len(zones))
        share = arriving + (1 - arriving.sum()) / len(zones)
    return spark.createDataFrame([(int(z), float(s)) for z, s in zip(zones, share, strict=True)], schema)


def central_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_centrality(lake.trips(spark, data_dir))
