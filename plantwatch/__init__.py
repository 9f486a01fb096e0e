"""Cable plant health monitoring on Spark: flags devices red or green from modem telemetry."""

__version__ = "0.1.0"
