"""Models trained on the send log: forecasts, early warnings, peer groups and recommendations.

Parameters per list, offer or creative stay in DataFrames, so they need not fit on one machine.
"""
