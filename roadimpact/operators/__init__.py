"""DataFrame operators of the crash impact analysis.

Every operator takes DataFrames and returns a DataFrame; none runs an action
unless its docstring says so.
"""
