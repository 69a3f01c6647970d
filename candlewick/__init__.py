"""candlewick: a Spark-native market-data engine.

It cleans and validates exchange ticks, rolls them into candles, imports
vendor history, builds normalised price patterns and finds the nearest
historical patterns, turns matches into risk-checked decisions, clears
orders into a trade ledger, and evaluates strategy settings in parallel.
The same DataFrame operators serve batch tables and Structured Streaming.
"""

__all__ = ["session"]
