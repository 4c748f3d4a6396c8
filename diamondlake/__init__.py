"""diamondlake: pitch-level baseball analytics on Spark.

Load landed seasons of pitch records, keep each pitch's latest download, clean and
enrich the pitches, and compute run expectancy per base-out state, run values per event
type, the effect of ending a half-inning after two opening strikeout outs, and pitcher
leaderboards. Every operator is a DataFrame-to-DataFrame function built from Spark's
own expressions, so the same code runs on one season locally or on many on a cluster.
"""

__version__ = "0.1.0"
