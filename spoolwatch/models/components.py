"""Principal component analysis of within-regime sensor variation."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spoolwatch.operators.readings import with_valid_regime
from spoolwatch.scaling.comoments import compute_comoments, compute_pooled_scatter
from spoolwatch.schemas import SENSOR_COLUMNS
from spoolwatch.sources.tables import empty_table

_SCHEMA = "component_no INT, sensor_no INT, loading DOUBLE, explained_share DOUBLE"


def principal_components(records: DataFrame, num_components: int = 2) -> DataFrame:
    """Return the leading eigenvectors of the sensor correlation matrix, after mean-centring within each regime.

    Spark aggregates the complete records into a single 21x21 matrix. Sensors with zero within-regime variance
    are excluded, and each vector's sign is chosen so that its largest-magnitude entry is positive.
    """
    scatter = compute_pooled_scatter(
        compute_comoments(
            with_valid_regime(records), "regime", SENSOR_COLUMNS, complete_only=True
        ),
        len(SENSOR_COLUMNS),
    )
    varying_idx = np.flatnonzero(scatter.diagonal() > 0)
    if len(varying_idx) < num_components:
        return empty_table(records.sparkSession, _SCHEMA)
    scales = np.sqrt(scatter.diagonal()[varying_idx])
    eigenvalues, eigenvectors = np.linalg.eigh(
        (scatter[np.ix_(varying_idx, varying_idx)] / np.outer(scales, scales)).astype(
            float
        )
    )
    components = eigenvectors.T[::-1][:num_components]
    signs = np.sign(
        components[np.arange(num_components), np.abs(components).argmax(axis=1)]
    )
    loadings = {
        "component_no": np.repeat(np.arange(1, num_components + 1), len(varying_idx)),
        "sensor_no": np.tile(varying_idx + 1, num_components),
        "loading": (components * signs[:, None]).ravel(),
        "explained_share": np.repeat(
            eigenvalues[::-1][:num_components] / len(varying_idx), len(varying_idx)
        ),
    }
    return records.sparkSession.createDataFrame(pa.table(loadings), _SCHEMA)
