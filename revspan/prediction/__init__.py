"""Predictive models of customer behaviour, each evaluated on held-out data.

A backtest trains only on data available as of a past *cut-off* month and compares its
predictions with later actuals. Jobs write their current predictions and evaluation
metrics to the ``prediction`` layer, and return the backtest.
"""
