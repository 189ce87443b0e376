"""Declarative rules for labeling readings and classifying engine health, shared by all jobs."""

from dataclasses import dataclass
from decimal import ROUND_FLOOR, Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, when

from spoolwatch.schemas import MONITORED_SENSORS

NORMAL = "NORMAL"
HEALTHY = "HEALTHY"
WARNING = "WARNING"
CRITICAL = "CRITICAL"
STATUSES = (CRITICAL, WARNING, HEALTHY)
COMPARISONS = (">", "<")


def count_column(label: str) -> str:
    """Return the name of the count column for a label or status."""
    return f"{label.lower()}_count"


@dataclass(frozen=True)
class Rule:
    """A strict threshold on one monitored sensor, and the label assigned to readings that cross it."""

    sensor: str
    comparison: str
    threshold: float
    label: str

    def __post_init__(self) -> None:
        if self.sensor not in MONITORED_SENSORS:
            raise ValueError(
                f"sensor must be one of {MONITORED_SENSORS}, not {self.sensor!r}"
            )
        if self.comparison not in COMPARISONS:
            raise ValueError(
                f"comparison must be one of {COMPARISONS}, not {self.comparison!r}"
            )

    def matches(self) -> Column:
        """Return whether a reading crosses the threshold. Null never matches; NaN is greater than any number."""
        return expr(
            f"({self.sensor} {self.comparison} double('{float(self.threshold)}')) IS TRUE"
        )


# Default rules, in order of precedence.
HIGH_TEMPERATURE = Rule("temperature_sensor", ">", 643.0, "HIGH_TEMPERATURE")
LOW_PRESSURE = Rule("pressure_sensor", "<", 553.0, "LOW_PRESSURE")
HIGH_FUEL_FLOW = Rule("fuel_flow_sensor", ">", 522.0, "HIGH_FUEL_FLOW")


@dataclass(frozen=True)
class HealthPolicy:
    """Ordered rules for labeling readings, and the warning and critical thresholds for engine health."""

    rules: tuple[Rule, ...] = (HIGH_TEMPERATURE, LOW_PRESSURE, HIGH_FUEL_FLOW)
    # Exclusive thresholds on an engine's lifetime anomaly count and its peak temperature (to two decimal places).
    critical_anomalies: int = 20
    warning_anomalies: int = 5
    warning_peak: float = 643.5

    @property
    def anomaly_labels(self) -> tuple[str, ...]:
        """The distinct labels other than ``NORMAL``, in rule order."""
        return tuple(
            dict.fromkeys(rule.label for rule in self.rules if rule.label != NORMAL)
        )

    @property
    def labels(self) -> tuple[str, ...]:
        """All possible labels for a reading."""
        return (NORMAL, *self.anomaly_labels)

    def label(self) -> Column:
        """Return the label of the first matching rule, or ``NORMAL`` if none matches."""
        # A flat coalesce parses for any rule count. Unlike CASE, it avoids Parquet filter pushdown, which misses NaN.
        return coalesce(
            *(when(rule.matches(), rule.label) for rule in self.rules), lit(NORMAL)
        )

    def is_anomaly(self) -> Column:
        """Return whether a reading's label is not ``NORMAL``. The result is never null."""
        return self.label() != NORMAL

    def is_overheated(self, temperature_col: str) -> Column:
        """Return whether the temperature, rounded half up to two decimal places, exceeds ``warning_peak``."""
        floored_threshold = Decimal(str(self.warning_peak)).quantize(
            Decimal("0.01"), ROUND_FLOOR
        )
        return expr(
            f"({temperature_col} >= {floored_threshold + Decimal('0.005')}D) IS TRUE"
        )

    def status(self, anomaly_count_col: str, peak_col: str) -> Column:
        """Derive the health status from the anomaly count and peak temperature."""
        return (
            when(expr(f"{anomaly_count_col} > {self.critical_anomalies}"), CRITICAL)
            .when(
                expr(f"{anomaly_count_col} > {self.warning_anomalies}")
                | self.is_overheated(peak_col),
                WARNING,
            )
            .otherwise(HEALTHY)
        )


DEFAULT_POLICY = HealthPolicy()
