"""Traffic reports and analytics for mobile network logs, on Apache Spark."""

__version__ = "0.1.0"
