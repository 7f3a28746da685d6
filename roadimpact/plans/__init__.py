"""Jobs of the crash impact analysis, each a function of (spark, data_dir).

``data_dir`` is a folder holding the input tables as Parquet (see
``roadimpact.sources.tables``).  Each job returns its result as a
DataFrame; jobs whose work includes writing tables write them under a fresh
folder below the session's checkpoint directory.
"""
