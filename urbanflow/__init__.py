"""urbanflow: batch and streaming analytics over urban transit feeds on Spark.

Metro card taps become journeys, station throughput, passenger timelines and
station load; bus stop events become stop-to-stop run times; taxi GPS pings
become ordered tracks, segments and gridded supply, demand, speed and flow.
Every operator is a DataFrame-to-DataFrame function built from Spark's own
joins, windows and aggregates.
"""

__version__ = "0.1.0"
