"""DataFrame transformations that do not modify stored tables.

Facts are aggregated to one row per station, fuel and day before any window, quantile or model is
applied. This bounds each series by the number of days, regardless of a station's invoice volume.
"""
