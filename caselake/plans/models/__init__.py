"""Machine learning jobs. Predictive jobs train only on data from before a cutoff date and return
the actual outcome alongside each prediction, so that every run can be evaluated.
"""
