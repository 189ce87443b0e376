"""Find similar engines by nearest-neighbour search over their sensor profiles."""

from pyspark.sql import DataFrame

from spoolwatch.functions.numbers import is_finite
from spoolwatch.operators.readings import HAS_ENGINE, with_valid_regime
from spoolwatch.operators.trends import SERIES_KEY
from spoolwatch.scaling.neighbours import find_nearest_neighbours
from spoolwatch.scaling.quantiles import compute_medians
from spoolwatch.schemas import MONITORED_SENSORS

# Sensors have a resolution of 0.01, so their medians are multiples of 0.005.
_PROFILE_RESOLUTION = 0.005


def sensor_profiles(silver: DataFrame) -> DataFrame:
    """Compute the exact median of each monitored sensor per engine and regime, using only complete readings."""
    return compute_medians(
        with_valid_regime(
            silver.filter(HAS_ENGINE).filter(is_finite(*MONITORED_SENSORS))
        ),
        SERIES_KEY,
        MONITORED_SENSORS,
    )


def similar_engines(silver: DataFrame, num_neighbours: int = 5) -> DataFrame:
    """Return each engine's nearest neighbours by sensor profile within each regime."""
    profiles = sensor_profiles(silver)
    peers = find_nearest_neighbours(
        profiles,
        "regime",
        "engine_id",
        MONITORED_SENSORS,
        num_neighbours,
        _PROFILE_RESOLUTION,
    )
    return peers.selectExpr(
        *SERIES_KEY, "rank_no", "peer AS peer_engine_id", "distance"
    )
