"""Reports on listeners, artists, tracks and data quality.

Listening time reports take the output of ``find_listens``, so events can be paired once and reused across reports.
"""
