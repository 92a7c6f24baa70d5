"""Daily weather, gauge and water-quality monitoring of open-water bathing sites on Apache Spark."""
