"""Models fitted to the telemetry: lifetimes, wear, fault modes, operating conditions and forecasts."""
