"""fleetsurge: surge detection, explanation and dispatch for fleet events on Spark.

Jobs live in :mod:`fleetsurge.plans` (each takes ``(spark, data_dir)``), the
reusable transforms in :mod:`fleetsurge.operators`, :mod:`fleetsurge.functions`
and :mod:`fleetsurge.sources`, and the continuous stages in
:mod:`fleetsurge.streaming`. Build a session with
:func:`fleetsurge.session.build_session` or bring your own.
"""

__version__ = "0.1.0"
