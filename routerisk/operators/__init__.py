"""DataFrame-to-DataFrame transformations.

`staging`, `lookup`, `ordering`, `quantiles`, `moments` and `components` are shared utilities that
the other modules use to avoid single-partition windows, cross joins and broadcasts without a size check.
"""
