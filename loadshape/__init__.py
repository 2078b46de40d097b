"""Hourly smart-meter analytics on Spark DataFrames.

The package learns 24-hour activity profiles from real hourly readings (a
per-meter, per-hour regression that removes the weather-driven share of load)
and generates reproducible synthetic series from such profiles. Around that
core it offers curation of the raw feed, ingestion of delivered text files,
streaming upserts and a set of reports over the curated readings.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from Spark
expressions; nothing is collected to the driver.
"""

__all__ = ["schemas", "session"]
