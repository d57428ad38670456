"""candlewatch: anomaly detection over OHLCV market candles, written as Spark jobs.

Every operator is a pure ``DataFrame -> DataFrame`` function.  All series travel
in one table keyed by ``(venue, symbol)``; per-series work is expressed with
window specifications partitioned by that key so that Catalyst plans a single
hash exchange and one sort for the whole feature / threshold / flag pipeline.
"""

from candlewatch.schema import SERIES_KEYS

__all__ = ["SERIES_KEYS"]
