"""End-to-end jobs composed from sources, operators and sinks.

Each job module also exposes its runnable entry points as functions of
``(spark, folder)``: they read the delivered tables from ``folder``, run the job into a
fresh folder under the session's shared working root and return the result as a
DataFrame.
"""
