"""loanlake: Spark jobs that stage, type, load and check consumer-loan data.

The library turns a wide raw loan extract (every column text) into six keyed,
typed tables, rolls city demographics up to one row per state, loads the
results into catalog tables, keeps a payment-status history from a report
feed, and answers portfolio, quality and modelling questions over whole
tables. All work is expressed with DataFrame and SQL operations so Catalyst
plans it and it scales with the cluster.
"""

__all__ = ["session", "schema"]
