"""Models trained with joins and aggregations, so no part of a model has to fit on a single machine."""
