"""DataFrame operators: profiling, cleaning, encoding, resampling, blending and evaluation.

Feature operators expect missing values to be null, which the sources ensure with
``replace_nans_with_nulls``. A ``by`` argument names non-null grouping columns, such as ``fold``;
the groups may be heavily skewed.
"""
