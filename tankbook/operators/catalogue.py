"""Station and fuel lookups, and active station-fuel pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, inline, lit, pmod, sequence, struct

from tankbook.schemas import STATION_PRODUCT_KEY

# Maximum number of fuels inlined in a query plan, and the target shard size for larger catalogues.
FUEL_BATCH_SIZE = 256


def get_active_pairs(
    stations: DataFrame, products: DataFrame, batch_size: int = FUEL_BATCH_SIZE
) -> DataFrame:
    """Return all pairs of active stations and fuels, with both names and station ``capacity``.

    A small fuel catalogue is inlined as a literal array and exploded per station to avoid a join.
    A larger one stays distributed: it is sharded by size, and each station joins to every shard.
    """
    active_stations = stations.filter("active").select(
        "station_id", "station", "capacity"
    )
    fuels = products.filter("active").select("product_id", "product")
    fuel_rows = fuels.take(batch_size + 1)
    if len(fuel_rows) <= batch_size:
        fuel_array = array(*[struct(*map(lit, fuel)) for fuel in fuel_rows])
        return active_stations.select(
            "*", inline(fuel_array.cast(f"array<{fuels.schema.simpleString()}>"))
        )
    num_shards = -(-fuels.count() // batch_size)
    replicated_stations = active_stations.withColumn(
        "shard", explode(sequence(lit(0), lit(num_shards - 1)))
    )
    sharded_fuels = fuels.withColumn("shard", pmod(F.hash("product_id"), num_shards))
    return replicated_stations.join(sharded_fuels, "shard").drop("shard")


def filter_active_pairs(
    df: DataFrame, stations: DataFrame, products: DataFrame
) -> DataFrame:
    """Filter to active pairs. If the join shuffles, the result is partitioned by pair."""
    return df.join(
        get_active_pairs(stations, products), STATION_PRODUCT_KEY, "left_semi"
    )


def with_station_name(
    df: DataFrame, stations: DataFrame, how: str = "left"
) -> DataFrame:
    return df.join(stations.select("station_id", "station"), "station_id", how)


def with_product_name(
    df: DataFrame, products: DataFrame, how: str = "left"
) -> DataFrame:
    return df.join(products.select("product_id", "product"), "product_id", how)


def with_capacity(df: DataFrame, stations: DataFrame) -> DataFrame:
    return df.join(stations.select("station_id", "capacity"), "station_id", "left")
