"""Offline jobs of the shop warehouse, by layer.

``ods`` loads raw partitions, ``dwd`` builds detail facts and the user history dimension,
``dws`` daily summaries, ``ads`` reports; ``traffic``, ``trade``, ``quality``, ``approx``,
``identity``, ``models`` and ``repair`` hold topic reports, data-quality checks,
approximate statistics, identity resolution, learned models and real-time/offline repair.
Each job is a function from DataFrames to a DataFrame, plus a function of
``(spark, base_path)`` that reads the raw sources under ``base_path`` and runs it.
"""
