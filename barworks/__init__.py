"""barworks: daily price-history analytics on Spark.

Landed CSV price files are validated line by line, typed into daily bars and
summarised per symbol and year; keyed attribute records are joined and merged;
a quote topic is validated and summarised as a stream.  Everything is built
from DataFrame operations so that Spark plans, partitions and shuffles the
work.
"""

__version__ = "0.1.0"
