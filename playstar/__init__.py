"""playstar: a Spark-native listening-history warehouse.

Turns landed "recently played" feed pages into a star schema (albums, artists,
tracks with audio features, plays), loads it incrementally so that replaying a
batch adds nothing, backfills audio features, and answers the reporting,
streaming and modelling questions a data team asks of that warehouse.

Every job is a DataFrame plan: Catalyst prunes nested columns at the scan,
pushes filters down, and picks the join strategy; Python only builds plans,
except for the optional feature-service lookup, which runs in Arrow batches.
"""

__version__ = "0.1.0"
