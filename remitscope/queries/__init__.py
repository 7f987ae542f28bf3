"""Named entry points: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` is a directory of ``<table>.parquet`` datasets or a published warehouse. Entry points
that write take a third argument, the ``warehouse`` to publish to. If it is omitted, they publish
to scratch storage that lasts until the application ends.
"""
