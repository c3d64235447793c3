"""Operators: functions from DataFrames to DataFrames.

* ``profiling``   - roles, counts, summaries, frequencies, overview
* ``cleaning``    - gap filling, date and number conversion, outlier capping
* ``correlation`` - Pearson and Spearman, tests, least-squares trends
* ``charts``      - frequencies, bins, group sums, boxes, crosstabs, series
* ``filters``     - predicates and filter dictionaries and rules
* ``rows``        - ordered previews, limits, samples, top categories
* ``quantiles``   - exact order statistics without single-task buffers
"""
