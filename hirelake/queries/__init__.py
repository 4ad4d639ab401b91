"""Jobs and reports exposed as functions that take ``(spark, data_dir)`` and return their result.

``data_dir`` holds the input tables. Stateful jobs run in a temporary workspace here, and their results
are read back from their output; use ``hirelake.plans`` to work with a persistent workspace.
"""
