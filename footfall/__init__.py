"""footfall: presence analytics for Wi-Fi sensor data on Apache Spark.

Device sightings from Wi-Fi sensors are decoded from their raw message
topics, matched to each sensor's signal thresholds, placed in a proximity
zone (IN, LIMIT, OUT or NO_POSITION) and counted: exact all-time counts of
unique devices and registered users, per-window device counts, visits,
profiles and data-quality reports.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's DataFrame API, so it runs the same on a laptop and on a cluster, and
most of them serve batch and streaming input alike.
"""

__version__ = "0.1.0"
