"""reelframe: a film catalogue's extraction, cleaning, reports and exports as Spark jobs.

Subpackages: ``functions`` (column rules and per-row helpers), ``operators``
(DataFrame transforms), ``sources`` (readers and writers), ``plans`` (runnable
jobs over a folder of tables) and ``streaming`` (Structured Streaming jobs).
"""
