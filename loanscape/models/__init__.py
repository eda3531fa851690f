"""Models trained on the ledger.

Each model first aggregates loans with identical features into weighted rows. The row count is
bounded by feature cardinality rather than loan count, so training passes stay cheap at any scale.
Every job writes its estimates together with a table of evaluation metrics.
"""
