"""Linear models in which every pass over the data is a Spark aggregation.

Only model-sized sums (terms by terms) are collected to the driver. Fitted values, residuals and
leverages are column expressions, so they are computed within the scan of whichever job needs them.
"""
