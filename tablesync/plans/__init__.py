"""Jobs over the contact tables, each a function of (spark, data_dir).

``data_dir`` is a folder of Parquet tables named ``<table>.parquet``.  Jobs that
change a table publish a new version under the session's checkpoint folder and
return what a fresh reader of that version sees.
"""
