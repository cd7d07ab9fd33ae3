"""velodock: a Spark-native warehouse for bike-share availability feeds.

Fetch logs of several city station feeds and of the commune registry are landed,
normalised into dated snapshot tables, and folded into a star schema (city and station
dimensions, one availability fact) that answers questions such as free docks per city
and mean bikes per station.
"""

__version__ = "0.1.0"
