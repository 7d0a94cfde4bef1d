"""Named jobs over a table directory.

Each public function takes ``(spark, tables_dir, ...)`` and returns a lazy
DataFrame (load jobs write tables first and return what they wrote).
Optional parameters have defaults: the report week is the newest loaded
week, ``n`` is 5 and ``k`` is 10.
"""
