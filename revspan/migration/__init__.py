"""Reconciliation jobs for teams migrating from a warehouse SQL implementation of the same model.

Unlike this library, that SQL duplicates rows in three places: when it joins dimensions
on a colliding hash key, when it looks up the fiscal base by customer and product instead
of by segment, and when it joins contracts on the top customer level alone. These jobs
reproduce that join fan-out so that every difference can be explained.
"""
