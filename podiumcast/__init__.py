"""Motor-racing data preparation and finishing-position forecasts on Apache Spark."""
