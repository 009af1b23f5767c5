"""Streaming jobs that keep warehouse tables up to date as extract files arrive.

The jobs use no watermarks, because corrections can arrive years late and must still be applied. Each
takes streams from ``sources.feeds.stream_feed`` and returns the started query. By default a query
processes the available data and stops; on restart, it resumes from its checkpoint in the warehouse.
"""
