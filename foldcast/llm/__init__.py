"""Operators that prepare text corpora for training language models.

Each operator takes and returns DataFrames. Added columns overwrite input columns of the same name,
and all other columns pass through unchanged. Nothing else in the library imports this
package.
"""
