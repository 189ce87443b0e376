"""Jet-engine telemetry and fleet health on Apache Spark.

Readings are published from text files to a topic as JSON messages, ingested into a table of labelled readings
("silver"), and aggregated into one health row per engine ("gold"). Reports are built from both tables.
"""

from spoolwatch.policy import DEFAULT_POLICY, HealthPolicy, Rule

__all__ = ["DEFAULT_POLICY", "HealthPolicy", "Rule"]
